WITH alerting AS (
  SELECT *, CASE WHEN hazard = 'rafale' THEN vent ELSE temperature END AS peak
  FROM latest_levels
  WHERE alerting AND ((hazard IN ('chaleur', 'gel') AND temperature BETWEEN -90 AND 60)
                      OR (hazard = 'rafale' AND vent BETWEEN 0 AND 400)))
SELECT location, hazard, count(*) OVER alert AS observations, min(observed_at) OVER alert AS first_at,
    max(observed_at) OVER alert AS last_at, peak, observed_at AS peak_at, obs_id, level
FROM alerting
WINDOW alert AS (PARTITION BY location, hazard)
QUALIFY row_number() OVER (
    PARTITION BY location, hazard ORDER BY CASE WHEN hazard = 'gel' THEN peak ELSE -peak END, observed_at) = 1
