WITH merged AS (
  SELECT location, max(timestamp) AS timestamp,
    max(risque_pluie) AS risque_pluie,
    max(risque_chaleur) AS risque_chaleur,
    max(risque_gel) AS risque_gel,
    max(risque_rafale) AS risque_rafale,
    max(risque_humidite) AS risque_humidite
  FROM (SELECT * FROM risk_summary UNION ALL SELECT * FROM risk_summary_stream)
  GROUP BY location)
SELECT m.*,
    CASE WHEN s.risque_pluie IS NULL THEN 'inserted' WHEN m IS DISTINCT FROM s THEN 'updated'
         ELSE 'unchanged' END AS action
FROM merged m LEFT JOIN risk_summary s ON m.location IS NOT DISTINCT FROM s.location
