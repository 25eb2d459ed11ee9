SELECT station_id, observed_at, reading_id,
    temperature, pression, humidite, point_de_rosee, vent_moyen, pluie_3h, pluie_1h
FROM latest_readings
