WITH RECURSIVE frosty AS (
  SELECT observed_at::DATE AS day, station_id, min(temperature) AS low
  FROM latest_readings JOIN current_stations USING (station_id)
  WHERE placed AND temperature BETWEEN -90 AND 0
  GROUP BY ALL),
links AS (
  SELECT a.day, a.station_id, b.station_id AS neighbour_id
  FROM frosty a
  JOIN station_distances d ON d.station_id = a.station_id AND d.distance_km <= 30
  JOIN frosty b ON b.station_id = d.neighbour_id AND b.day = a.day),
reachable AS (
  SELECT day, station_id, station_id AS reached FROM frosty
  UNION
  SELECT r.day, r.station_id, l.neighbour_id
  FROM reachable r JOIN links l ON l.day = r.day AND l.station_id = r.reached)
SELECT r.day, r.station_id, min(reached) AS zone_id, count(*) AS zone_size, min(low) AS zone_low
FROM reachable r JOIN frosty f ON f.day = r.day AND f.station_id = r.reached
GROUP BY r.day, r.station_id
