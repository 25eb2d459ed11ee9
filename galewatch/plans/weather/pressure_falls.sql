WITH pressures AS (SELECT * FROM latest_readings WHERE pression BETWEEN 850 AND 1100)
SELECT r.station_id, r.observed_at, b.observed_at AS baseline_at, r.pression,
    round(b.pression - r.pression, 3) AS fall
FROM pressures r
ASOF JOIN pressures b ON r.station_id = b.station_id AND r.observed_at - INTERVAL 3 HOUR >= b.observed_at
WHERE b.observed_at >= r.observed_at - INTERVAL 4 HOUR AND fall >= 3
