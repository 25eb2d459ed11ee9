WITH marked AS (
  SELECT *, coalesce(lag(alerting) OVER series AND observed_at - lag(observed_at) OVER series <= INTERVAL 6 HOUR,
                     false) AS continues
  FROM latest_levels
  WINDOW series AS (PARTITION BY location, hazard ORDER BY observed_at)),
numbered AS (
  SELECT *, sum((NOT continues)::INT) OVER (PARTITION BY location, hazard ORDER BY observed_at) AS episode
  FROM marked WHERE alerting)
SELECT location, hazard, min(observed_at) AS started_at, max(observed_at) AS ended_at,
    count(*) AS observations, arg_max(level, severity) AS level
FROM numbered
GROUP BY location, hazard, episode
