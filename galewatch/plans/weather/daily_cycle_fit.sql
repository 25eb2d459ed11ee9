-- Least squares in two steps: the sine term is first freed of what it shares with the cosine term.
WITH terms AS (
  SELECT station_id, temperature, cos(2 * pi() * epoch(observed_at::TIME) / 86400) AS c,
      sin(2 * pi() * epoch(observed_at::TIME) / 86400) AS s
  FROM station_temperatures
  QUALIFY count(*) OVER (PARTITION BY station_id) >= 24
      AND count(DISTINCT hour(observed_at)) OVER (PARTITION BY station_id) >= 4),
freed AS (
  SELECT *, s - c * regr_slope(s, c) OVER (PARTITION BY station_id) AS own_s FROM terms),
with_sine AS (
  SELECT *, regr_slope(temperature, own_s) OVER (PARTITION BY station_id) AS sine FROM freed),
fitted AS (
  SELECT *, regr_slope(temperature - sine * s, c) OVER (PARTITION BY station_id) AS cosine,
      regr_intercept(temperature - sine * s, c) OVER (PARTITION BY station_id) AS base
  FROM with_sine)
SELECT station_id, count(*) AS readings, base, cosine, sine, sqrt(cosine * cosine + sine * sine) AS amplitude,
    sqrt(avg(pow(temperature - base - cosine * c - sine * s, 2))) AS rmse
FROM fitted
GROUP BY station_id, base, cosine, sine
