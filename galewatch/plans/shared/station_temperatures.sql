-- The latest readings that have a plausible temperature.
SELECT * FROM latest_readings WHERE temperature BETWEEN -90 AND 60
