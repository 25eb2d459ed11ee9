-- Both sides' values as finite floats, with the severity of their heat, frost and gust levels.
WITH sides AS (
  SELECT true AS exported, location, observed_at, reading_id AS id, loaded_at AS received_at,
      try_cast(temperature AS FLOAT) AS t, try_cast(vent_moyen AS FLOAT) AS v,
      row_number() OVER (PARTITION BY station_id, observed_at ORDER BY loaded_at DESC, reading_id DESC) = 1 AS latest
  FROM typed_readings JOIN audited_stations USING (station_id)
  UNION ALL
  SELECT false, location, observed_at, obs_id, arrived_at, temperature, vent,
      row_number() OVER (PARTITION BY location, observed_at ORDER BY arrived_at DESC, obs_id DESC) = 1
  FROM labelled_observations
  WHERE description IS NULL AND temperature_min IS NULL AND temperature_max IS NULL),
levelled AS MATERIALIZED (
  SELECT *,
      CASE WHEN t >= 40 THEN 3 WHEN t >= 33 AND t < 39 THEN 2 WHEN t >= 27 AND t < 32 THEN 1 ELSE 0 END AS heat,
      CASE WHEN t <= -5 THEN 3 WHEN t <= -2 THEN 2 WHEN t <= 0 THEN 1 ELSE 0 END AS frost,
      CASE WHEN v >= 80 THEN 3 WHEN v >= 50 THEN 2 WHEN v >= 30 THEN 1 ELSE 0 END AS gust
  FROM (SELECT * REPLACE (if(isfinite(t), t, NULL) AS t, if(isfinite(v), v, NULL) AS v) FROM sides))
SELECT a.location, a.observed_at, a.id AS obs_id, e.id AS reading_id, e.t AS temperature, e.v AS vent,
    a.t AS archived_temperature, a.v AS archived_vent,
    bool_or(a.t IS NOT DISTINCT FROM e.t AND a.v IS NOT DISTINCT FROM e.v) OVER one_time AS superseded,
    e.heat > a.heat OR e.frost > a.frost OR e.gust > a.gust AS hides_hazard,
    a.heat > e.heat OR a.frost > e.frost OR a.gust > e.gust AS overstates_hazard
FROM levelled a JOIN levelled e ON a.location = e.location AND a.observed_at = e.observed_at
WHERE a.latest AND NOT a.exported AND e.exported
WINDOW one_time AS (PARTITION BY a.location, a.observed_at)
QUALIFY NOT bool_or(e.latest AND a.t IS NOT DISTINCT FROM e.t AND a.v IS NOT DISTINCT FROM e.v) OVER one_time
  AND row_number() OVER (PARTITION BY a.location, a.observed_at ORDER BY e.received_at DESC, e.id DESC) = 1
