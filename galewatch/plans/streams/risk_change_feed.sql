WITH offered AS (
  SELECT message_id, location, arrived_at, unnest(['pluie', 'chaleur', 'gel', 'rafale', 'humidite']) AS hazard,
    unnest([risque_pluie, risque_chaleur, risque_gel, risque_rafale, risque_humidite]) AS new_level
  FROM labelled_messages)
SELECT message_id, hazard, location, arrived_at,
    max(new_level) OVER (
        PARTITION BY location, hazard ORDER BY arrived_at, message_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS old_level,
    new_level, new_level NOT IN ('aucun', 'bas') AS alerts
FROM offered
QUALIFY old_level IS NULL OR new_level > old_level
