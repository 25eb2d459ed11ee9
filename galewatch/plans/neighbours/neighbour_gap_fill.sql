-- Every step carries all values found so far, for as long as their day still gains some.
WITH RECURSIVE steps AS (
  SELECT observed_at::DATE AS day, station_id, min(temperature) AS temperature_low, 0 AS round, 0 AS step
  FROM station_temperatures JOIN current_stations USING (station_id)
  WHERE placed
  GROUP BY ALL
  UNION ALL (
    WITH known AS (SELECT * FROM steps),
    added AS (
      SELECT k.day, d.neighbour_id AS station_id, avg(k.temperature_low) AS temperature_low, k.step + 1 AS round
      FROM known k
      JOIN station_distances d ON d.station_id = k.station_id AND d.distance_km <= 30
      ANTI JOIN known o ON o.day = k.day AND o.station_id = d.neighbour_id
      GROUP BY k.day, d.neighbour_id, k.step)
    SELECT *, round AS step FROM added
    UNION ALL
    SELECT * REPLACE (step + 1 AS step) FROM known WHERE day IN (SELECT day FROM added)))
SELECT day, station_id, temperature_low, round FROM steps WHERE round = step
