WITH days AS (
  SELECT arrived_at::DATE AS day, count(*) AS messages, max(arrived_at) AS read_until
  FROM parsed_messages GROUP BY day),
first_days AS (
  SELECT min(arrived_at)::DATE AS first_day FROM parsed_messages GROUP BY location)
SELECT row_number() OVER (ORDER BY day) AS batch, messages, read_until,
    (sum(messages) OVER (ORDER BY day DESC) - messages)::BIGINT AS backlog,
    (SELECT count(*) FROM first_days WHERE first_day <= day) AS locations
FROM days
