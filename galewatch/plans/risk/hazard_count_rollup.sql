SELECT hazard, level, day, count(*) AS observations, count(DISTINCT location) AS locations
FROM latest_levels
GROUP BY hazard, CUBE (level, day)
