"""Reusable DataFrame transformations for building jobs and reports."""
