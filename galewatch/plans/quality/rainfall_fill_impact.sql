SELECT station_id, count(*) AS readings,
    count(*) FILTER ((pluie_3h IS NULL AND pluie_1h > 0) OR (pluie_1h IS NULL AND pluie_3h > 0)) AS zeroed,
    coalesce(sum(pluie_1h) FILTER (pluie_1h > 0 AND pluie_3h IS NOT NULL), 0) AS rain_coupled,
    coalesce(sum(pluie_1h) FILTER (pluie_1h > 0), 0) AS rain_separate
FROM latest_readings
WHERE on_the_hour
GROUP BY station_id
