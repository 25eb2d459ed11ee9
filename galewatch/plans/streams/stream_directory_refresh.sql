WITH older_half AS (
  SELECT * FROM station_directory QUALIFY row_number() OVER (ORDER BY entry_id) <= ceil(count(*) OVER () / 2)),
first_names AS (
  SELECT * FROM older_half QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY entry_id DESC) = 1),
met AS (
  SELECT reading_id, r.station_id, f.name AS first_name, c.name AS last_name, c.entry_id IS NULL AS held,
    r.loaded_at < '2024-03-04' AS early, f.entry_id IS NOT NULL AS listed_early
  FROM typed_readings r
  LEFT JOIN first_names f ON f.station_id = r.station_id
  LEFT JOIN current_stations c ON c.station_id = r.station_id)
SELECT reading_id, station_id,
    CASE WHEN held THEN 'held' WHEN early AND NOT listed_early THEN 'released' ELSE 'direct' END AS status,
    CASE WHEN early AND listed_early THEN first_name ELSE last_name END AS location, timestamp, temperature, vent
FROM met JOIN station_reading_clean USING (reading_id)
