WITH typed AS (
  SELECT reading_id, dh_utc AS timestamp, humidite,
    CASE WHEN regexp_full_match(temperature, ' *[+-]?\d+(\.\d+)? *') THEN try_cast(temperature AS DOUBLE) END AS t,
    CASE WHEN regexp_full_match(vent_moyen, ' *[+-]?\d+(\.\d+)? *') THEN try_cast(vent_moyen AS DOUBLE) END AS v,
    CASE WHEN regexp_full_match(pression, ' *[+-]?\d+(\.\d+)? *') THEN try_cast(pression AS DOUBLE) END AS p,
    CASE WHEN regexp_full_match(pluie_3h, ' *[+-]?\d+(\.\d+)? *') THEN try_cast(pluie_3h AS DOUBLE) END AS r3,
    CASE WHEN regexp_full_match(pluie_1h, ' *[+-]?\d+(\.\d+)? *') THEN try_cast(pluie_1h AS DOUBLE) END AS r1
  FROM station_readings)
SELECT reading_id, timestamp, t AS temperature,
    CASE WHEN t < 10 AND v > 4.8 THEN round(13.12 + 0.6215 * t + (0.3965 * t - 11.37) * pow(v, 0.16), 1)
         WHEN t < 10 AND v < 4.8 THEN round(t + (0.1345 * t - 1.59) * v, 1)
         ELSE t END AS temperature_ressentie,
    p AS pression, humidite, v AS vent,
    CASE WHEN r3 IS NULL OR r1 IS NULL THEN 0 ELSE r3 END AS pluie_3h,
    CASE WHEN r3 IS NULL OR r1 IS NULL THEN 0 ELSE r1 END AS pluie_1h
FROM typed
