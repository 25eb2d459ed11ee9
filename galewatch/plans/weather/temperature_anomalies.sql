SELECT location, observed_at, temperature, avg(temperature) OVER slot AS normal,
    (temperature - normal) / stddev_samp(temperature) OVER slot AS z
FROM latest_observations
WHERE temperature BETWEEN -90 AND 60
WINDOW slot AS (PARTITION BY location, hour(observed_at) // 3)
QUALIFY count(*) OVER slot >= 10 AND min(temperature) OVER slot < max(temperature) OVER slot AND abs(z) > 2.5
