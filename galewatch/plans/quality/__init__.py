"""Data quality checks for messages, feeds and sensors."""
