WITH marked AS (
  SELECT *, level IS DISTINCT FROM lag(level) OVER (PARTITION BY location, hazard ORDER BY observed_at) AS starts
  FROM latest_levels),
numbered AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY location, hazard ORDER BY observed_at) AS run FROM marked)
SELECT location, hazard, min(observed_at) AS valid_from,
    lead(min(observed_at)) OVER (PARTITION BY location, hazard ORDER BY run) AS valid_to,
    level, count(*) AS observations
FROM numbered
GROUP BY location, hazard, run, level
