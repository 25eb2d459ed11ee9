WITH rejected AS (
  SELECT m.*, v.verdict AS rejected_as,
    CASE WHEN location IS NULL AND json_type(doc, '$.id_station') = 'VARCHAR' THEN doc ->> '$.id_station' END AS raw_id
  FROM labelled_messages m JOIN message_validation v USING (message_id)
  WHERE v.verdict <> 'ok'),
repaired AS (
  SELECT message_id, rejected_as, coalesce(location, name, raw_id) AS place, humidite, humidity, description,
    CASE WHEN raw_id IS NULL THEN timestamp ELSE doc ->> '$.dh_utc' END AS moment,
    list_transform(
        [doc -> '$.temperature', CASE WHEN raw_id IS NULL THEN doc -> '$.vent' ELSE doc -> '$.vent_moyen' END,
         doc -> '$.pluie_1h'],
        lambda member: CASE
            WHEN json_type(member) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                OR regexp_full_match(member ->> '$', ' *[+-]?\d+(\.\d+)? *')
            THEN try_cast(member ->> '$' AS FLOAT) END) AS numbers
  FROM rejected LEFT JOIN current_stations ON station_id = raw_id)
SELECT message_id, rejected_as,
    CASE WHEN rejected_as IN ('empty', 'unreadable') THEN rejected_as
         WHEN place IS NULL OR place = '' THEN 'no_location'
         WHEN (regexp_full_match(moment, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d') AND moment >= '0001'
               AND try_cast(moment AS TIMESTAMP) IS NOT NULL) IS NOT true THEN 'bad_time'
         WHEN (numbers[1] BETWEEN -90 AND 60) IS NOT true THEN 'bad_temperature'
         WHEN (numbers[2] BETWEEN 0 AND 400) IS NOT true THEN 'bad_wind'
         WHEN (humidity BETWEEN 0 AND 100) IS NOT true THEN 'bad_humidity'
         ELSE 'ok' END AS verdict,
    place AS location, moment AS timestamp, numbers[1] AS temperature, numbers[2] AS vent, humidite, description,
    numbers[3] AS pluie_1h
FROM repaired
