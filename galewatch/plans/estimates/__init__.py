"""Approximate queries based on sketches and trained models."""
