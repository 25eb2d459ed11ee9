WITH hot AS (
  SELECT location, day, max(temperature) AS high,
      day - (row_number() OVER (PARTITION BY location ORDER BY day))::INT AS wave
  FROM latest_observations
  WHERE temperature BETWEEN -90 AND 60
  GROUP BY location, day
  HAVING high >= 33)
SELECT location, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS days, max(high) AS peak,
    (count(*) FILTER (high >= 40))::INT AS extreme_days
FROM hot
GROUP BY location, wave
HAVING days >= 3
