WITH members AS (
  SELECT message_id, arrived_at, unnest(names) AS field, unnest(json_type(doc, '$.*')) AS type,
      generate_subscripts(names, 1) AS place
  FROM (SELECT *, json_keys(doc) AS names FROM message_documents)),
kinds AS (
  SELECT arrived_at, field,
      CASE WHEN type IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number' WHEN type = 'VARCHAR' THEN 'string'
           ELSE lower(type) END AS kind,
      field IN ('location', 'humidite', 'description', 'timestamp') AS is_text,
      field IN ('temperature', 'temperature_ressentie', 'temperature_min', 'temperature_max', 'pression', 'vent',
                'qualite_air', 'pluie_3h', 'pluie_1h') AS is_float
  FROM members
  QUALIFY row_number() OVER (PARTITION BY message_id, field ORDER BY place DESC) = 1)
SELECT field, kind, count(*) AS messages, min(arrived_at) AS first_seen, max(arrived_at) AS last_seen,
    is_text OR is_float AS declared, kind <> 'null' AND NOT is_text AND NOT (is_float AND kind = 'number') AS lost
FROM kinds
GROUP BY field, kind, is_text, is_float
