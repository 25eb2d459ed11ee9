WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY city ORDER BY fetched_at, response_id) AS place FROM city_polls),
streaks AS (
  SELECT *, place - coalesce(max(place) FILTER (usable) OVER (PARTITION BY city ORDER BY place), 0) AS streak
  FROM numbered)
SELECT city, count(*) AS polls, count(*) FILTER (NOT usable) AS failures, max(streak) AS longest_streak,
    max(fetched_at) FILTER (usable) AS last_success
FROM streaks
GROUP BY city
