-- The last delivery per location and valid time.
SELECT *, observed_at::DATE AS day, count(*) OVER (PARTITION BY location, observed_at) AS deliveries
FROM located_deliveries
WHERE observed_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY location, observed_at ORDER BY arrived_at DESC, obs_id DESC) = 1
