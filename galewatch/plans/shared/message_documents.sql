-- Topic messages with `doc`, their value if it is a UTF-8 JSON object.
SELECT message_id, key, value, make_timestamp(epoch_us(arrived_at)) AS arrived_at,
    CASE WHEN try(json_type(text)) = 'OBJECT' THEN try_cast(text AS JSON) END AS doc
FROM (SELECT *, try(decode(value)) AS text FROM topic_messages)
