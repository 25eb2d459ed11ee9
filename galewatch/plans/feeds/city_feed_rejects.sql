SELECT response_id, city, fetched_at, body, CASE WHEN readable THEN 'no_measures' ELSE 'unreadable' END AS reason
FROM city_polls
WHERE watched AND NOT usable
