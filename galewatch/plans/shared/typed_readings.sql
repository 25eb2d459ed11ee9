-- Station readings with their time and measures read from text.
SELECT station_id, reading_id, make_timestamp(epoch_us(loaded_at)) AS loaded_at,
    CASE WHEN regexp_full_match(dh_utc, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d') AND dh_utc >= '0001'
         THEN try_cast(dh_utc AS TIMESTAMP) END AS observed_at,
    CASE WHEN regexp_full_match(temperature, ' *[+-]?\d+(\.\d+)? *')
         THEN try_cast(temperature AS DOUBLE) END AS temperature,
    CASE WHEN regexp_full_match(pression, ' *[+-]?\d+(\.\d+)? *') THEN try_cast(pression AS DOUBLE) END AS pression,
    CASE WHEN regexp_full_match(humidite, ' *[+-]?\d+(\.\d+)? *') THEN try_cast(humidite AS DOUBLE) END AS humidite,
    CASE WHEN regexp_full_match(point_de_rosee, ' *[+-]?\d+(\.\d+)? *')
         THEN try_cast(point_de_rosee AS DOUBLE) END AS point_de_rosee,
    CASE WHEN regexp_full_match(vent_moyen, ' *[+-]?\d+(\.\d+)? *')
         THEN try_cast(vent_moyen AS DOUBLE) END AS vent_moyen,
    CASE WHEN regexp_full_match(pluie_3h, ' *[+-]?\d+(\.\d+)? *') THEN try_cast(pluie_3h AS DOUBLE) END AS pluie_3h,
    CASE WHEN regexp_full_match(pluie_1h, ' *[+-]?\d+(\.\d+)? *') THEN try_cast(pluie_1h AS DOUBLE) END AS pluie_1h
FROM station_readings
