WITH versions AS (
  SELECT location, observed_at, temperature, vent, humidite, description, arrived_at, true AS stored, 0 AS message_id
  FROM latest_observations
  UNION ALL
  SELECT location, observed_at, temperature, vent, humidite, description, arrived_at, false, message_id
  FROM timed_messages)
SELECT * EXCLUDE (stored, message_id),
    CASE WHEN stored THEN 'kept'
         WHEN bool_or(stored) OVER (PARTITION BY location, observed_at) THEN 'updated'
         ELSE 'inserted' END AS action
FROM versions
QUALIFY row_number() OVER (
    PARTITION BY location, observed_at ORDER BY arrived_at DESC, stored DESC, message_id DESC) = 1
