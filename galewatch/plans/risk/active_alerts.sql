-- As of 2024-03-08 12:00.
WITH known AS (
  SELECT location, observed_at,
    unnest(['pluie', 'chaleur', 'gel', 'rafale', 'humidite']) AS hazard,
    unnest([risque_pluie, risque_chaleur, risque_gel, risque_rafale, risque_humidite]) AS level
  FROM located_deliveries
  WHERE arrived_at <= TIMESTAMP '2024-03-08 12:00:00'
    AND observed_at > TIMESTAMP '2024-03-07 12:00:00' AND observed_at <= TIMESTAMP '2024-03-08 12:00:00')
SELECT location, hazard, level, observed_at AS last_seen,
    count(*) OVER (PARTITION BY location, hazard) AS observations
FROM known CROSS JOIN label_order
WHERE level NOT IN ('aucun', 'bas')
QUALIFY row_number() OVER (
    PARTITION BY location, hazard ORDER BY list_position(mildest_first, level) DESC, observed_at DESC) = 1
