SELECT *
FROM (
  SELECT location, unnest(['chaleur', 'rafale', 'humidite']) AS hazard,
      unnest([max(risque_chaleur), max(risque_rafale), max(risque_humidite)]) AS reported,
      unnest([
        CASE WHEN bool_or(temperature >= 40) THEN 'extrême' WHEN bool_or(temperature >= 33) THEN 'élevé'
             WHEN bool_or(temperature >= 27) THEN 'modéré' ELSE 'aucun' END,
        CASE WHEN bool_or(vent >= 80) THEN 'très fort' WHEN bool_or(vent >= 50) THEN 'fort'
             WHEN bool_or(vent >= 30) THEN 'modéré' ELSE 'aucun' END,
        CASE WHEN max(humidity) >= 70 THEN 'élevé' WHEN max(humidity) >= 40 THEN 'modéré'
             WHEN max(humidity) < 40 THEN 'bas' END]) AS corrected
  FROM located_deliveries
  GROUP BY location)
WHERE reported IS DISTINCT FROM corrected
