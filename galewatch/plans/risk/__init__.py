"""Batch queries for hazard labels, summaries, alerts and reports."""
