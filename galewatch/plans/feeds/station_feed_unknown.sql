SELECT * EXCLUDE (known, name)
FROM station_response_flatten
WHERE NOT known AND station_id IN (SELECT station_id FROM catalogue_ids)
