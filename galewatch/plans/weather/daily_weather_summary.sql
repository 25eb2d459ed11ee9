SELECT location, day, count(*) AS observations,
    min(temperature) FILTER (temperature BETWEEN -90 AND 60) AS temperature_low,
    max(temperature) FILTER (temperature BETWEEN -90 AND 60) AS temperature_high,
    avg(temperature) FILTER (temperature BETWEEN -90 AND 60) AS temperature_mean,
    max(vent) FILTER (vent BETWEEN 0 AND 400) AS vent_high,
    avg(humidity) FILTER (humidity BETWEEN 0 AND 100) AS humidite_mean
FROM latest_observations
GROUP BY location, day
