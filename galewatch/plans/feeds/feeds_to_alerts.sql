WITH topic AS (
  SELECT location, timestamp, temperature::FLOAT AS temperature, vent::FLOAT AS vent, humidite, description
  FROM city_feed_publish
  UNION ALL
  SELECT location, timestamp, temperature::FLOAT, vent::FLOAT, humidite, NULL FROM station_feed_publish),
labelled AS (
  SELECT *,
    CASE WHEN regexp_full_match(humidite, ' *[+-]?\d+(\.\d+)? *') THEN try_cast(humidite AS DOUBLE) END AS humidity,
    CASE WHEN contains(description, 'rain') OR (contains(description, 'cloud') AND humidity >= 70)
         THEN 'probable' ELSE 'aucun' END AS risque_pluie,
    CASE WHEN temperature >= 40 THEN 'extrême'
         WHEN temperature >= 33 AND temperature < 39 THEN 'élevé'
         WHEN temperature >= 27 AND temperature < 32 THEN 'modéré' ELSE 'aucun' END AS risque_chaleur,
    CASE WHEN temperature <= -5 THEN 'sévère' WHEN temperature <= -2 THEN 'modéré'
         WHEN temperature <= 0 THEN 'léger' ELSE 'aucun' END AS risque_gel,
    CASE WHEN vent >= 80 THEN 'très fort' WHEN vent >= 50 THEN 'fort'
         WHEN vent >= 30 THEN 'modéré' ELSE 'aucun' END AS risque_rafale,
    CASE WHEN humidity < 40 THEN 'bas' WHEN humidity < 70 THEN 'modéré' ELSE 'élevé' END AS risque_humidite
  FROM topic),
summary AS (
  SELECT location, max(timestamp) AS timestamp,
    max(risque_pluie) AS risque_pluie,
    max(risque_chaleur) AS risque_chaleur,
    max(risque_gel) AS risque_gel,
    max(risque_rafale) AS risque_rafale,
    max(risque_humidite) AS risque_humidite
  FROM labelled GROUP BY location)
SELECT location, timestamp, hazard, level, 'Risque de ' || hazard AS title,
    coalesce(timestamp, 'None') || chr(10) || 'Risque ' || level || ' de ' || hazard || ' à' || chr(10)
        || coalesce(location, 'None') AS message
FROM (
  SELECT location, timestamp,
    unnest(['pluie', 'chaleur', 'gel', 'rafale', 'humidite']) AS hazard,
    unnest([risque_pluie, risque_chaleur, risque_gel, risque_rafale, risque_humidite]) AS level
  FROM summary)
WHERE level NOT IN ('aucun', 'bas')
