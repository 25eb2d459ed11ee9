WITH documents AS (
  SELECT response_id, try_cast(body AS JSON) AS doc FROM station_responses),
listed AS (
  SELECT response_id, entry ->> '$.id' AS station_id, entry ->> '$.name' AS name, true AS known
  FROM (
    SELECT response_id, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place
    FROM (SELECT response_id, json_extract(doc, '$.stations[*]') AS entries FROM documents))
  QUALIFY row_number() OVER (PARTITION BY response_id, station_id ORDER BY place DESC) = 1),
lists AS (
  SELECT response_id, unnest(json_keys(doc, '$.hourly')) AS station_id,
      unnest(json_extract(doc, '$.hourly.*')) AS readings
  FROM documents
  WHERE json_type(doc, '$.hourly') = 'OBJECT'),
readings AS (
  SELECT response_id, station_id, unnest(items) AS reading, generate_subscripts(items, 1) - 1 AS position
  FROM (SELECT *, json_extract(readings, '$[*]') AS items FROM lists WHERE station_id <> '_params'))
SELECT response_id, station_id, position::INT AS position, coalesce(known, false) AS known, name,
    reading ->> '$.dh_utc' AS dh_utc,
    reading ->> '$.temperature' AS temperature,
    reading ->> '$.pression' AS pression,
    reading ->> '$.humidite' AS humidite,
    reading ->> '$.point_de_rosee' AS point_de_rosee,
    reading ->> '$.vent_moyen' AS vent_moyen,
    reading ->> '$.vent_direction' AS vent_direction,
    reading ->> '$.pluie_3h' AS pluie_3h,
    reading ->> '$.pluie_1h' AS pluie_1h
FROM readings LEFT JOIN listed USING (response_id, station_id)
WHERE json_type(reading) = 'OBJECT'
