SELECT station_id, lines,
    EXISTS (SELECT 1 FROM station_directory d WHERE d.station_id = c.station_id) AS listed,
    (SELECT count(*) FROM typed_readings r WHERE r.station_id = c.station_id) AS readings,
    (SELECT max(observed_at) FROM typed_readings r WHERE r.station_id = c.station_id) AS last_reading
FROM (SELECT station_id, count(*) AS lines FROM catalogue_ids GROUP BY station_id) c
