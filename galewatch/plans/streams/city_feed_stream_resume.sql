SELECT response_id, city AS location, strftime(fetched_at, '%Y-%m-%d %H:%M:%S') AS timestamp, temperature, vent,
    humidite, description
FROM city_polls
WHERE usable AND watched
