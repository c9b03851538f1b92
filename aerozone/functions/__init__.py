"""Functions of the air-quality zoning engine."""
