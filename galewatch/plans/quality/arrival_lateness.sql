WITH delays AS (
  SELECT location, observed_at, date_diff('second', observed_at, date_trunc('second', arrived_at)) AS delay,
      max(observed_at) OVER (PARTITION BY location ORDER BY epoch_us(arrived_at)
                             RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
  FROM located_deliveries
  WHERE observed_at IS NOT NULL)
SELECT location, count(*) AS observations,
    list_sort(list(delay))[(count(*) + 1) // 2] AS median_delay,
    list_sort(list(delay))[(95 * count(*) + 99) // 100] AS p95_delay,
    max(delay) AS max_delay, count(*) FILTER (observed_at < newest_before) AS out_of_order
FROM delays
GROUP BY location
