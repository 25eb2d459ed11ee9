WITH hazards AS (
  SELECT hazard, (SELECT count(*) FROM latest_levels l WHERE l.hazard = h.hazard AND alerting) AS active
  FROM unnest(['pluie', 'chaleur', 'gel', 'rafale', 'humidite']) h(hazard)),
together AS (
  SELECT a.hazard AS hazard_a, b.hazard AS hazard_b, count(*) AS together, count(DISTINCT location) AS locations
  FROM latest_levels a JOIN latest_levels b USING (location, observed_at)
  WHERE a.alerting AND b.alerting
  GROUP BY ALL)
SELECT a.hazard AS hazard_a, b.hazard AS hazard_b, coalesce(t.together, 0) AS together,
    coalesce(t.locations, 0) AS locations,
    coalesce(t.together, 0)::DOUBLE * (SELECT count(*) FROM latest_observations)
        / nullif(a.active::DOUBLE * b.active, 0) AS lift
FROM hazards a
JOIN hazards b ON a.hazard < b.hazard
LEFT JOIN together t ON t.hazard_a = a.hazard AND t.hazard_b = b.hazard
