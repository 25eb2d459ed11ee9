"""Spatial queries based on the distance between locations."""
