SELECT station_id, observed_at, temperature, lag(temperature) OVER series AS previous_temperature,
    lead(temperature) OVER series AS next_temperature
FROM latest_readings
WHERE temperature IS NOT NULL
WINDOW series AS (PARTITION BY station_id ORDER BY observed_at)
QUALIFY observed_at - lag(observed_at) OVER series <= INTERVAL 3 HOUR
    AND lead(observed_at) OVER series - observed_at <= INTERVAL 3 HOUR
    AND (round(temperature - greatest(previous_temperature, next_temperature), 3) >= 10
         OR round(least(previous_temperature, next_temperature) - temperature, 3) >= 10)
