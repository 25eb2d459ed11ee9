"""Batch jobs that take DataFrames as input and write to a given topic or folder."""
