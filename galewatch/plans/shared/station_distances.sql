-- By brute force, every ordered pair of different placed stations within 100 km.
SELECT a.station_id, b.station_id AS neighbour_id,
    2 * 6371 * asin(least(1, sqrt(
        pow(sin(radians(b.latitude - a.latitude) / 2), 2)
        + cos(radians(a.latitude)) * cos(radians(b.latitude))
          * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS distance_km
FROM current_stations a JOIN current_stations b ON b.latitude BETWEEN a.latitude - 1 AND a.latitude + 1
WHERE a.placed AND b.placed AND a.station_id <> b.station_id AND distance_km <= 100
