WITH sides AS (
  SELECT false AS late, location, timestamp, temperature, vent, humidity, description
  FROM labelled_messages JOIN message_validation USING (message_id) WHERE verdict = 'ok'
  UNION ALL
  SELECT true, location, timestamp, temperature, vent, try_cast(humidite AS DOUBLE), description
  FROM quarantine_replay WHERE verdict = 'ok'),
levels AS (
  SELECT late, location, try_cast(timestamp AS TIMESTAMP)::DATE AS day,
    unnest(['pluie', 'chaleur', 'gel', 'rafale', 'humidite']) AS hazard,
    unnest([
      if(contains(description, 'rain') OR (contains(description, 'cloud') AND humidity >= 70), 'probable', 'aucun'),
      CASE WHEN temperature >= 40 THEN 'extrême' WHEN temperature >= 33 AND temperature < 39 THEN 'élevé'
           WHEN temperature >= 27 AND temperature < 32 THEN 'modéré' ELSE 'aucun' END,
      CASE WHEN temperature <= -5 THEN 'sévère' WHEN temperature <= -2 THEN 'modéré'
           WHEN temperature <= 0 THEN 'léger' ELSE 'aucun' END,
      CASE WHEN vent >= 80 THEN 'très fort' WHEN vent >= 50 THEN 'fort' WHEN vent >= 30 THEN 'modéré' ELSE 'aucun' END,
      CASE WHEN humidity < 40 THEN 'bas' WHEN humidity < 70 THEN 'modéré' ELSE 'élevé' END]) AS level
  FROM sides),
ordered AS (SELECT levels.*, list_position(mildest_first, level) AS severity FROM levels CROSS JOIN label_order)
SELECT location, day, hazard,
    arg_max(level, severity) FILTER (NOT late) AS old_level,
    arg_max(level, severity) FILTER (late) AS new_level,
    count(*) FILTER (late AND level NOT IN ('aucun', 'bas')) AS alerting
FROM ordered
GROUP BY location, day, hazard
HAVING alerting > 0 AND max(severity) FILTER (late) > coalesce(max(severity) FILTER (NOT late), 0)
