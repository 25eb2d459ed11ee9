"""Spark batch and streaming jobs for weather feeds, hazard labels and alerts."""

__version__ = "0.1.0"
