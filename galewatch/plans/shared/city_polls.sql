-- City responses with their fields, and whether they hold an object `main`.
SELECT response_id, city, make_timestamp(epoch_us(fetched_at)) AS fetched_at, body, doc IS NOT NULL AS readable,
    coalesce(json_type(doc, '$.main') = 'OBJECT', false) AS usable,
    coalesce(city IN (SELECT city FROM city_watchlist), false) AS watched,
    CASE WHEN json_type(doc, '$.main.temp') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN (doc ->> '$.main.temp')::DOUBLE END AS temperature,
    CASE WHEN json_type(doc, '$.main.feels_like') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN (doc ->> '$.main.feels_like')::DOUBLE END AS temperature_ressentie,
    CASE WHEN json_type(doc, '$.main.temp_min') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN (doc ->> '$.main.temp_min')::DOUBLE END AS temperature_min,
    CASE WHEN json_type(doc, '$.main.temp_max') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN (doc ->> '$.main.temp_max')::DOUBLE END AS temperature_max,
    CASE WHEN json_type(doc, '$.main.pressure') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN (doc ->> '$.main.pressure')::DOUBLE END AS pression,
    CASE WHEN json_type(doc, '$.wind.speed') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN (doc ->> '$.wind.speed')::DOUBLE END AS vent,
    CASE WHEN json_type(doc, '$.coord.lat') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN (doc ->> '$.coord.lat')::DOUBLE END AS latitude,
    CASE WHEN json_type(doc, '$.coord.lon') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN (doc ->> '$.coord.lon')::DOUBLE END AS longitude,
    doc ->> '$.main.humidity' AS humidite,
    doc ->> '$.weather[0].description' AS description
FROM (SELECT *, CASE WHEN try(json_type(body)) = 'OBJECT' THEN try_cast(body AS JSON) END AS doc FROM city_responses)
