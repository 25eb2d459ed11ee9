WITH spots AS (
  SELECT DISTINCT latitude, longitude FROM city_polls
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
nearest AS (
  SELECT c.latitude, c.longitude, s.station_id,
    2 * 6371 * asin(least(1, sqrt(
        pow(sin(radians(s.latitude - c.latitude) / 2), 2)
        + cos(radians(c.latitude)) * cos(radians(s.latitude))
          * pow(sin(radians(s.longitude - c.longitude) / 2), 2)))) AS distance_km
  FROM spots c JOIN current_stations s ON s.latitude BETWEEN c.latitude - 1 AND c.latitude + 1
  WHERE s.placed AND distance_km <= 30
  QUALIFY row_number() OVER (PARTITION BY c.latitude, c.longitude ORDER BY distance_km, s.station_id) = 1)
SELECT p.response_id, p.city, p.temperature AS city_temperature, n.station_id, r.observed_at,
    r.temperature AS station_temperature, r.pluie_1h
FROM city_polls p
LEFT JOIN nearest n USING (latitude, longitude)
LEFT JOIN latest_readings r
    ON r.station_id = n.station_id AND r.observed_at BETWEEN p.fetched_at - INTERVAL 3 HOUR AND p.fetched_at
WHERE p.usable
QUALIFY row_number() OVER (PARTITION BY p.response_id ORDER BY r.observed_at DESC) = 1
