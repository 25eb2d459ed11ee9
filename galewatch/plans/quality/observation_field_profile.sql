WITH fields AS (
  SELECT make_timestamp(epoch_us(arrived_at))::DATE AS day,
      unnest(['location', 'humidite', 'description', 'timestamp', 'temperature', 'temperature_ressentie',
              'temperature_min', 'temperature_max', 'pression', 'vent', 'qualite_air', 'pluie_3h',
              'pluie_1h']) AS field,
      unnest([location, humidite, description, timestamp]) AS text,
      unnest([NULL, NULL, NULL, NULL, temperature, temperature_ressentie, temperature_min, temperature_max,
              pression, vent, qualite_air, pluie_3h, pluie_1h]) AS number
  FROM (SELECT DISTINCT * FROM observations))
SELECT day, field, count(*) AS observations, count(*) - count(text) - count(number) AS nulls,
    count(DISTINCT text) + count(DISTINCT number) AS distinct_values,
    min(number) FILTER (isfinite(number)) AS lowest, max(number) FILTER (isfinite(number)) AS highest
FROM fields
GROUP BY day, field
