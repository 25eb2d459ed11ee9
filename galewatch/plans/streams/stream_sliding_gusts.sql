SELECT location, date_trunc('hour', observed_at) - to_hours(back) AS window_start, count(*) AS messages,
    max(vent) AS vent_high,
    CASE WHEN vent_high < 50 THEN 'modéré' WHEN vent_high < 80 THEN 'fort' ELSE 'très fort' END AS level
FROM timed_messages, range(3) hours(back)
WHERE vent BETWEEN 0 AND 400
GROUP BY location, window_start
HAVING vent_high >= 30
