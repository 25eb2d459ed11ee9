-- One row per deduplicated observation and hazard.
SELECT *, level NOT IN ('aucun', 'bas') AS alerting, list_position(mildest_first, level) AS severity
FROM (
  SELECT location, observed_at, day, obs_id, temperature, vent,
    unnest(['pluie', 'chaleur', 'gel', 'rafale', 'humidite']) AS hazard,
    unnest([risque_pluie, risque_chaleur, risque_gel, risque_rafale, risque_humidite]) AS level
  FROM latest_observations) CROSS JOIN label_order
