SELECT reading_id, station_id, dh_utc, temperature, vent_moyen, make_timestamp(epoch_us(loaded_at)) AS loaded_at
FROM station_readings r
WHERE NOT EXISTS (SELECT 1 FROM station_directory d WHERE d.station_id = r.station_id)
