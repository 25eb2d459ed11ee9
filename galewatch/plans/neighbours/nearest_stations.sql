SELECT station_id, (row_number() OVER (PARTITION BY station_id ORDER BY distance_km, neighbour_id))::INT AS rank,
    neighbour_id, distance_km
FROM station_distances
QUALIFY rank <= 3
