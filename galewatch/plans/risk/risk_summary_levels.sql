SELECT *, level NOT IN ('aucun', 'bas') AS alerting
FROM (
  SELECT location, timestamp,
    unnest(['pluie', 'chaleur', 'gel', 'rafale', 'humidite']) AS hazard,
    unnest([risque_pluie, risque_chaleur, risque_gel, risque_rafale, risque_humidite]) AS level
  FROM risk_summary)
