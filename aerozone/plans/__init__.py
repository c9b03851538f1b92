"""Plans of the air-quality zoning engine."""
