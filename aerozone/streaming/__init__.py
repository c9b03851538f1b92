"""Streaming of the air-quality zoning engine."""
