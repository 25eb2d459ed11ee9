WITH due_times AS (
  SELECT location, observed_at, true AS is_due,
    bool_or(temperature <= 0 OR temperature >= 27 AND temperature < 32 OR temperature >= 33 AND temperature < 39
            OR temperature >= 40 OR vent_moyen >= 30) AS hazardous
  FROM latest_readings JOIN audited_stations USING (station_id)
  GROUP BY location, observed_at),
archived_times AS (
  SELECT DISTINCT location, observed_at, true AS is_archived FROM labelled_observations
  WHERE observed_at IS NOT NULL AND location IN (SELECT location FROM audited_stations))
SELECT location, observed_at::DATE AS day, count(is_due) AS due, count(is_archived) AS archived,
    count(*) FILTER (is_archived IS NULL) AS missing,
    count(*) FILTER (is_due IS NULL) AS unexpected,
    count(*) FILTER (is_archived IS NULL AND hazardous) AS missed_hazards
FROM due_times FULL JOIN archived_times USING (location, observed_at)
GROUP BY ALL
