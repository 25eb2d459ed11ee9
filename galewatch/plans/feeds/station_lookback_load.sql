-- For a run at 2024-03-05 14:20.
SELECT reading_id, station_id, s.name AS location, c.timestamp, c.temperature, c.vent, c.temperature_ressentie
FROM station_reading_clean c
JOIN typed_readings r USING (reading_id)
JOIN current_stations s USING (station_id)
WHERE r.observed_at >= TIMESTAMP '2024-03-05 12:00:00' AND r.observed_at < TIMESTAMP '2024-03-06 00:00:00'
  AND station_id IN (SELECT station_id FROM catalogue_ids)
