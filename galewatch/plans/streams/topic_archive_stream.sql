SELECT message_id, observed_at::DATE AS day, location, observed_at, temperature, vent, humidite, description,
    arrived_at
FROM timed_messages
