SELECT c.reading_id, r.observed_at::DATE AS day, s.name AS location, c.* EXCLUDE (reading_id)
FROM station_reading_clean c
JOIN typed_readings r USING (reading_id)
JOIN current_stations s USING (station_id)
WHERE r.observed_at IS NOT NULL
