SELECT location, timestamp, hazard, level, 'Risque de ' || hazard AS title,
    coalesce(timestamp, 'None') || chr(10) || 'Risque ' || level || ' de ' || hazard || ' à' || chr(10)
        || coalesce(location, 'None') AS message
FROM (
  SELECT location, timestamp,
    unnest(['pluie', 'chaleur', 'gel', 'rafale', 'humidite']) AS hazard,
    unnest([risque_pluie, risque_chaleur, risque_gel, risque_rafale, risque_humidite]) AS level
  FROM risk_summary)
WHERE level NOT IN ('aucun', 'bas')
