-- A day with under 100,000 kept messages is one file. Beyond that, `files` is an upper bound.
SELECT observed_at::DATE AS day,
    count(*) FILTER (observed_at >= '2024-03-10') AS kept,
    count(*) FILTER (observed_at < '2024-03-10') AS removed,
    count(DISTINCT location) FILTER (observed_at >= '2024-03-10') AS locations,
    ceil(kept / 100000)::BIGINT AS files
FROM timed_messages
GROUP BY day
