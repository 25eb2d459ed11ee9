SELECT *,
    CASE WHEN vent >= 80 THEN 'très fort' WHEN vent >= 50 THEN 'fort'
         WHEN vent >= 30 THEN 'modéré' ELSE 'aucun' END AS risque_rafale
FROM (
  SELECT 'city' AS feed, location, timestamp, temperature, vent * 3.6::DOUBLE AS vent, humidite, description,
      NULL::DOUBLE AS pluie_1h
  FROM city_feed_publish
  UNION ALL
  SELECT 'station', location, timestamp, temperature, vent, humidite, NULL, pluie_1h
  FROM station_feed_publish)
