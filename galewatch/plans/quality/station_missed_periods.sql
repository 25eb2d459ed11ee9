-- Missing readings belong to one period if as many of their station's readings were archived before each.
WITH archived_times AS (SELECT DISTINCT location, observed_at, true AS is_archived FROM labelled_observations),
due AS (
  SELECT station_id, observed_at, is_archived,
    temperature <= 0 OR temperature >= 27 AND temperature < 32 OR temperature >= 33 AND temperature < 39
      OR temperature >= 40 OR vent_moyen >= 30 AS alerts,
    count(is_archived) OVER (PARTITION BY station_id ORDER BY observed_at) AS archived_before
  FROM latest_readings JOIN audited_stations USING (station_id) LEFT JOIN archived_times USING (location, observed_at))
SELECT station_id, min(observed_at) AS first_at, max(observed_at) AS last_at, count(*) AS readings,
    bool_or(alerts IS TRUE) AS hazardous
FROM due
WHERE is_archived IS NULL
GROUP BY station_id, archived_before
