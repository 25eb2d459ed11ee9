"""Structured Streaming jobs. Each job stores its tables and checkpoint under a single folder."""
