"""Data sources and sinks: input tables, topics and stored tables."""
