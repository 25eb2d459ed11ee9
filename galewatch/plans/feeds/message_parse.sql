SELECT * EXCLUDE (key, value, arrived_at, doc) FROM parsed_messages
