WITH held AS (
  SELECT *, least(lead(observed_at) OVER (PARTITION BY location, hazard ORDER BY observed_at),
                  observed_at + INTERVAL 3 HOUR) AS held_until
  FROM latest_levels),
split AS (
  SELECT * EXCLUDE (day), unnest([day, day + 1]) AS day FROM held WHERE alerting)
SELECT location, day, hazard, level,
    sum(greatest(0, date_diff('second', greatest(observed_at, day), least(held_until, day + 1))))::BIGINT AS seconds
FROM split
GROUP BY ALL
HAVING seconds > 0
