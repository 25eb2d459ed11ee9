SELECT location, lag(observed_at) OVER (PARTITION BY location ORDER BY observed_at) AS gap_start,
    observed_at AS gap_end, date_diff('second', gap_start, gap_end) AS seconds
FROM latest_observations
QUALIFY seconds > 6 * 3600
