WITH timed AS (
  SELECT response_id, known AND station_id IN (SELECT station_id FROM catalogue_ids) AS wanted,
    CASE WHEN regexp_full_match(dh_utc, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d') AND dh_utc >= '0001'
         THEN try_cast(dh_utc AS TIMESTAMP) END AS observed_at
  FROM station_response_flatten)
SELECT response_id, count(observed_at) AS readings, min(observed_at) AS first_at, max(observed_at) AS last_at,
    coalesce(first_at < '2024-03-12 00:00:00' AND last_at >= '2024-03-11 12:00:00', false) AS selected,
    count(*) FILTER (wanted AND observed_at >= '2024-03-11 12:00:00' AND observed_at < '2024-03-12') AS published
FROM station_responses LEFT JOIN timed USING (response_id)
GROUP BY response_id
