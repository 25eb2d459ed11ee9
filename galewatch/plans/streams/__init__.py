"""Streaming jobs that run until all available input is processed."""
