-- Parsed messages with their time, their humidity as a number and their five labels.
SELECT *,
    CASE WHEN regexp_full_match(timestamp, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d') AND timestamp >= '0001'
         THEN try_cast(timestamp AS TIMESTAMP) END AS observed_at,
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
FROM parsed_messages
