WITH judged AS (
  SELECT r.station_id, r.temperature AS t,
    CASE WHEN r.temperature NOT BETWEEN -90 AND 60 THEN 'range'
         WHEN spike.station_id IS NOT NULL THEN 'spike'
         WHEN run.station_id IS NOT NULL THEN 'stuck'
         WHEN odd.station_id IS NOT NULL THEN 'neighbour' ELSE 'ok' END AS verdict
  FROM latest_readings r
  LEFT JOIN temperature_spikes spike ON spike.station_id = r.station_id AND spike.observed_at = r.observed_at
  LEFT JOIN stuck_sensors run ON run.station_id = r.station_id AND r.observed_at BETWEEN started_at AND ended_at
  LEFT JOIN neighbour_temperature_check odd ON odd.station_id = r.station_id AND odd.observed_at = r.observed_at
  WHERE r.temperature IS NOT NULL),
labelled AS (
  SELECT station_id, verdict, unnest(['chaleur', 'gel']) AS hazard,
    unnest([CASE WHEN t >= 40 THEN 'extrême' WHEN t >= 33 AND t < 39 THEN 'élevé'
                 WHEN t >= 27 AND t < 32 THEN 'modéré' ELSE 'aucun' END,
            CASE WHEN t <= -5 THEN 'sévère' WHEN t <= -2 THEN 'modéré'
                 WHEN t <= 0 THEN 'léger' ELSE 'aucun' END]) AS label
  FROM judged)
SELECT station_id, hazard, count(*) FILTER (label <> 'aucun') AS alerting,
    count(*) FILTER (label <> 'aucun' AND verdict <> 'ok') AS rejected,
    coalesce(list_sort(list(DISTINCT verdict) FILTER (label <> 'aucun' AND verdict <> 'ok')), []) AS reasons,
    arg_max(label, list_position(mildest_first, label)) AS raw_level,
    arg_max(label, list_position(mildest_first, label)) FILTER (verdict = 'ok') AS level
FROM labelled CROSS JOIN label_order
GROUP BY station_id, hazard
HAVING alerting > 0
