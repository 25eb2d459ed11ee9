WITH marked AS (
  SELECT *, date_diff('second', lag(observed_at) OVER (PARTITION BY location ORDER BY observed_at), observed_at)
      > 4 * 3600 AS starts
  FROM timed_messages
  WHERE temperature BETWEEN -90 AND 0),
numbered AS (
  SELECT *, count(*) FILTER (starts) OVER (PARTITION BY location ORDER BY observed_at) AS session FROM marked)
SELECT location, min(observed_at) AS started_at, max(observed_at) AS ended_at, count(*) AS messages,
    min(temperature) AS lowest,
    CASE WHEN lowest <= -5 THEN 'sévère' WHEN lowest <= -2 THEN 'modéré' ELSE 'léger' END AS level
FROM numbered
GROUP BY location, session
