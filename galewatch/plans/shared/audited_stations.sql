-- The catalogued stations that have a name, which is their location in the archive.
SELECT station_id, name AS location FROM current_stations
WHERE name IS NOT NULL AND station_id IN (SELECT station_id FROM catalogue_ids)
