SELECT station_id, observed_at, sum(pluie_1h) OVER last_day AS rain_24h, (count(*) OVER last_day)::INT AS hours,
    (count(*) FILTER (pluie_1h > 0) OVER last_day)::INT AS wet_hours
FROM latest_readings
WHERE on_the_hour AND pluie_1h >= 0
WINDOW last_day AS (
    PARTITION BY station_id ORDER BY observed_at RANGE BETWEEN INTERVAL 23 HOUR PRECEDING AND CURRENT ROW)
