WITH labelled AS (
  SELECT *, vent_moyen AS vent, humidite AS humidity,
    CASE WHEN temperature >= 40 THEN 'extrême'
         WHEN temperature >= 33 AND temperature < 39 THEN 'élevé'
         WHEN temperature >= 27 AND temperature < 32 THEN 'modéré' ELSE 'aucun' END AS risque_chaleur,
    CASE WHEN temperature <= -5 THEN 'sévère' WHEN temperature <= -2 THEN 'modéré'
         WHEN temperature <= 0 THEN 'léger' ELSE 'aucun' END AS risque_gel,
    CASE WHEN vent >= 80 THEN 'très fort' WHEN vent >= 50 THEN 'fort'
         WHEN vent >= 30 THEN 'modéré' ELSE 'aucun' END AS risque_rafale,
    CASE WHEN humidity < 40 THEN 'bas' WHEN humidity < 70 THEN 'modéré' ELSE 'élevé' END AS risque_humidite
  FROM typed_readings)
SELECT station_id, name, count(*) AS readings, max(observed_at) AS last_reading,
    arg_max(risque_chaleur, list_position(mildest_first, risque_chaleur)) AS risque_chaleur,
    arg_max(risque_gel, list_position(mildest_first, risque_gel)) AS risque_gel,
    arg_max(risque_rafale, list_position(mildest_first, risque_rafale)) AS risque_rafale,
    arg_max(risque_humidite, list_position(mildest_first, risque_humidite)) AS risque_humidite
FROM labelled JOIN current_stations USING (station_id) CROSS JOIN label_order
GROUP BY station_id, name
