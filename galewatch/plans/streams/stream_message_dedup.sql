SELECT message_id, arrived_at, location, timestamp, temperature
FROM parsed_messages
QUALIFY key IS NULL OR row_number() OVER (PARTITION BY key ORDER BY arrived_at, message_id) = 1
