SELECT message_id,
    CASE WHEN value IS NULL OR octet_length(value) = 0 THEN 'empty'
         WHEN doc IS NULL THEN 'unreadable'
         WHEN location IS NULL OR location = '' THEN 'no_location'
         WHEN observed_at IS NULL THEN 'bad_time'
         WHEN (temperature BETWEEN -90 AND 60) IS NOT true THEN 'bad_temperature'
         WHEN (vent BETWEEN 0 AND 400) IS NOT true THEN 'bad_wind'
         WHEN (humidity BETWEEN 0 AND 100) IS NOT true THEN 'bad_humidity'
         ELSE 'ok' END AS verdict
FROM labelled_messages
