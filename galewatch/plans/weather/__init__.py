"""Weather summaries and derived time series."""
