SELECT location, observed_at, obs_id, temperature, pression, humidite, vent, description, deliveries
FROM latest_observations
