SELECT name AS location, timestamp, temperature, temperature_ressentie, NULL::DOUBLE AS temperature_min,
    NULL::DOUBLE AS temperature_max, pression, humidite, vent, pluie_3h, pluie_1h
FROM cleaned_responses
