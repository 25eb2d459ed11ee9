-- The last load per station and valid time.
SELECT *, observed_at = date_trunc('hour', observed_at) AS on_the_hour
FROM typed_readings
WHERE observed_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id, observed_at ORDER BY loaded_at DESC, reading_id DESC) = 1
