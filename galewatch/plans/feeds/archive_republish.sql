SELECT
    location,
    CASE WHEN isfinite(temperature) THEN temperature END AS temperature,
    CASE WHEN isfinite(temperature_ressentie) THEN temperature_ressentie END AS temperature_ressentie,
    CASE WHEN isfinite(temperature_min) THEN temperature_min END AS temperature_min,
    CASE WHEN isfinite(temperature_max) THEN temperature_max END AS temperature_max,
    CASE WHEN isfinite(pression) THEN pression END AS pression,
    humidite,
    CASE WHEN isfinite(vent) THEN vent END AS vent,
    description,
    CASE WHEN isfinite(qualite_air) THEN qualite_air END AS qualite_air,
    timestamp,
    CASE WHEN isfinite(pluie_3h) THEN pluie_3h END AS pluie_3h,
    CASE WHEN isfinite(pluie_1h) THEN pluie_1h END AS pluie_1h
FROM (SELECT DISTINCT * FROM observations)
