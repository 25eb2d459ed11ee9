WITH spreads AS (
  SELECT name,
    max(2 * 6371 * asin(least(1, sqrt(
        pow(sin(radians(b.latitude - a.latitude) / 2), 2)
        + cos(radians(a.latitude)) * cos(radians(b.latitude))
          * pow(sin(radians(b.longitude - a.longitude) / 2), 2))))) AS spread_km
  FROM current_stations a JOIN current_stations b USING (name)
  WHERE a.placed AND b.placed AND a.station_id < b.station_id
  GROUP BY name)
SELECT name, count(*) AS stations, list(station_id ORDER BY station_id) AS station_ids, spread_km
FROM current_stations LEFT JOIN spreads USING (name)
WHERE name IS NOT NULL
GROUP BY name, spread_km
HAVING stations > 1
