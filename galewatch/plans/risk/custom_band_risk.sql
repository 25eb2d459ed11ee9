WITH measured AS (
  SELECT obs_id, location,
      unnest(['humidite', 'temperature', 'temperature_ressentie', 'temperature_min', 'temperature_max',
              'pression', 'vent', 'qualite_air', 'pluie_3h', 'pluie_1h']) AS measure,
      unnest([humidity, temperature, temperature_ressentie, temperature_min, temperature_max,
              pression, vent, qualite_air, pluie_3h, pluie_1h]) AS value
  FROM located_deliveries),
taken AS (
  SELECT location, b.*
  FROM measured JOIN risk_bands b USING (measure)
  WHERE NOT isnan(value)
    AND (low IS NULL OR value > low OR (low_closed AND value = low))
    AND (high IS NULL OR value < high OR (high_closed AND value = high))
  QUALIFY row_number() OVER (PARTITION BY obs_id, profile, hazard ORDER BY severity DESC, band_id) = 1)
SELECT location, band_id, profile, hazard, label, severity, count(*) AS observations
FROM taken
GROUP BY ALL
