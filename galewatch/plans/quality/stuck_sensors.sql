WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY observed_at)
          - row_number() OVER (PARTITION BY station_id, temperature + 0.0::DOUBLE ORDER BY observed_at) AS run
  FROM latest_readings
  WHERE temperature IS NOT NULL)
SELECT station_id, min(observed_at) AS started_at, max(observed_at) AS ended_at, count(*) AS readings, temperature
FROM numbered
GROUP BY station_id, temperature, run
HAVING readings >= 4 AND date_diff('second', started_at, ended_at) >= 12 * 3600
