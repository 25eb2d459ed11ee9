"""City and station feeds, which publish stored provider data as messages."""
