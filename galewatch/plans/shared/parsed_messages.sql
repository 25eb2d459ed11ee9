-- Topic messages with the thirteen observation fields.
SELECT *,
    doc ->> '$.location' AS location,
    CASE WHEN json_type(doc, '$.temperature') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN (doc ->> '$.temperature')::FLOAT END AS temperature,
    CASE WHEN json_type(doc, '$.temperature_ressentie') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN (doc ->> '$.temperature_ressentie')::FLOAT END AS temperature_ressentie,
    CASE WHEN json_type(doc, '$.temperature_min') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN (doc ->> '$.temperature_min')::FLOAT END AS temperature_min,
    CASE WHEN json_type(doc, '$.temperature_max') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN (doc ->> '$.temperature_max')::FLOAT END AS temperature_max,
    CASE WHEN json_type(doc, '$.pression') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN (doc ->> '$.pression')::FLOAT END AS pression,
    doc ->> '$.humidite' AS humidite,
    CASE WHEN json_type(doc, '$.vent') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN (doc ->> '$.vent')::FLOAT END AS vent,
    doc ->> '$.description' AS description,
    CASE WHEN json_type(doc, '$.qualite_air') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN (doc ->> '$.qualite_air')::FLOAT END AS qualite_air,
    doc ->> '$.timestamp' AS timestamp,
    CASE WHEN json_type(doc, '$.pluie_3h') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN (doc ->> '$.pluie_3h')::FLOAT END AS pluie_3h,
    CASE WHEN json_type(doc, '$.pluie_1h') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN (doc ->> '$.pluie_1h')::FLOAT END AS pluie_1h
FROM message_documents
