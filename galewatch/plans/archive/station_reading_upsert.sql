WITH versions AS (
  SELECT station_id, observed_at, temperature, pression, vent_moyen, pluie_1h, loaded_at AS received_at,
    true AS stored, 0 AS response_id, 0 AS position
  FROM latest_readings
  UNION ALL
  SELECT station_id,
    CASE WHEN regexp_full_match(dh_utc, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d') AND dh_utc >= '0001'
         THEN try_cast(dh_utc AS TIMESTAMP) END,
    CASE WHEN regexp_full_match(temperature, ' *[+-]?\d+(\.\d+)? *') THEN try_cast(temperature AS DOUBLE) END,
    CASE WHEN regexp_full_match(pression, ' *[+-]?\d+(\.\d+)? *') THEN try_cast(pression AS DOUBLE) END,
    CASE WHEN regexp_full_match(vent_moyen, ' *[+-]?\d+(\.\d+)? *') THEN try_cast(vent_moyen AS DOUBLE) END,
    CASE WHEN regexp_full_match(pluie_1h, ' *[+-]?\d+(\.\d+)? *') THEN try_cast(pluie_1h AS DOUBLE) END,
    make_timestamp(epoch_us(fetched_at)), false, response_id, position
  FROM station_response_flatten JOIN station_responses USING (response_id))
SELECT * EXCLUDE (stored, response_id, position),
    CASE WHEN stored THEN 'kept'
         WHEN bool_or(stored) OVER (PARTITION BY station_id, observed_at) THEN 'updated'
         ELSE 'inserted' END AS action
FROM versions
WHERE observed_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY station_id, observed_at
    ORDER BY received_at DESC, stored DESC, response_id DESC, position DESC) = 1
