WITH steps AS (
  SELECT *, lead(observed_at) OVER series AS next_at, lead(temperature) OVER series AS next_temperature
  FROM station_temperatures
  WINDOW series AS (PARTITION BY station_id ORDER BY observed_at)),
hours AS (
  SELECT *, unnest(range(date_trunc('hour', observed_at) + INTERVAL 1 HOUR, next_at, INTERVAL 1 HOUR)) AS hour
  FROM steps
  WHERE date_diff('second', observed_at, next_at) <= 6 * 3600)
SELECT station_id, observed_at AS hour, temperature, false AS interpolated FROM steps WHERE on_the_hour
UNION ALL
SELECT station_id, hour,
    temperature + (next_temperature - temperature) * epoch(hour - observed_at) / epoch(next_at - observed_at), true
FROM hours
