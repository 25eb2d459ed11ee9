SELECT a.station_id, a.observed_at, a.temperature, count(*)::INT AS neighbours,
    median(b.temperature) AS neighbour_median
FROM station_temperatures a
JOIN station_distances d ON d.station_id = a.station_id AND d.distance_km <= 30
JOIN station_temperatures b ON b.station_id = d.neighbour_id AND b.observed_at = a.observed_at
WHERE a.on_the_hour
GROUP BY a.station_id, a.observed_at, a.temperature
HAVING neighbours >= 2 AND round(abs(a.temperature - neighbour_median), 3) > 5
