"""Sources of the air-quality zoning engine."""
