"""Archive deduplication and upserts."""
