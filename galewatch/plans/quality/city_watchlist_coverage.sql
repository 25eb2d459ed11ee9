SELECT city, count(*) FILTER (fetched_at IS NULL) AS entries, count(fetched_at) AS polls,
    make_timestamp(epoch_us(max(fetched_at))) AS last_poll
FROM (SELECT city, NULL AS fetched_at FROM city_watchlist UNION ALL SELECT city, fetched_at FROM city_responses)
WHERE city IS NOT NULL
GROUP BY city
