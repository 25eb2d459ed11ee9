SELECT location, max(observed_at) AS last_seen,
    date_diff('second', max(observed_at), max(max(observed_at)) OVER ()) AS silent_seconds
FROM timed_messages
WHERE observed_at <= arrived_at
GROUP BY location
QUALIFY silent_seconds > 12 * 3600
