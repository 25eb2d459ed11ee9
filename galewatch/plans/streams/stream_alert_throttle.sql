-- Each step finds the first later alert that is worse than the last one sent, or six hours after it.
WITH RECURSIVE levels AS (
  SELECT message_id, location, arrived_at,
    unnest(['pluie', 'chaleur', 'gel', 'rafale', 'humidite']) AS hazard,
    unnest([risque_pluie, risque_chaleur, risque_gel, risque_rafale, risque_humidite]) AS level
  FROM labelled_messages
  WHERE location IS NOT NULL),
alerting AS MATERIALIZED (
  SELECT levels.*, list_position(mildest_first, level) AS severity,
      row_number() OVER (PARTITION BY location, hazard ORDER BY arrived_at, message_id) AS place
  FROM levels CROSS JOIN label_order
  WHERE level NOT IN ('aucun', 'bas')),
sent AS (
  SELECT *, 'first' AS reason FROM alerting WHERE place = 1
  UNION ALL (
    SELECT a.*, CASE WHEN a.severity > s.severity THEN 'escalation' ELSE 'reminder' END
    FROM sent s JOIN alerting a ON a.location = s.location AND a.hazard = s.hazard AND a.place > s.place
    WHERE a.severity > s.severity OR a.arrived_at >= s.arrived_at + INTERVAL 6 HOUR
    QUALIFY row_number() OVER (PARTITION BY a.location, a.hazard ORDER BY a.place) = 1))
SELECT message_id, hazard, location, level, arrived_at, reason FROM sent
