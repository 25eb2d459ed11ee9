"""Reports over the archive and the station history. Each takes DataFrames and returns a DataFrame."""
