"""Models trained on weather readings: forecasting, estimation, climate clustering and sensor drift detection."""
