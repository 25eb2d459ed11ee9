SELECT city AS location, temperature, temperature_ressentie, temperature_min, temperature_max, pression,
    humidite, vent, description, strftime(fetched_at, '%Y-%m-%d %H:%M:%S') AS timestamp
FROM city_polls
WHERE usable AND watched
