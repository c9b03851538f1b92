"""Operators of the air-quality zoning engine."""
