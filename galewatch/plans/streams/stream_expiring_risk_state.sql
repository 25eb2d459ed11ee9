-- With twelve idle hours and six hours of delay allowed.
WITH marked AS (
  SELECT *, arrived_at > lag(arrived_at) OVER (PARTITION BY location ORDER BY arrived_at) + INTERVAL 12 HOUR AS starts
  FROM labelled_messages
  WHERE (date_trunc('second', arrived_at) > observed_at + INTERVAL 6 HOUR) IS NOT true),
numbered AS (
  SELECT *, count(*) FILTER (starts) OVER (PARTITION BY location ORDER BY arrived_at) AS spell FROM marked)
SELECT location, min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival, max(timestamp) AS timestamp,
    count(*) AS messages,
    arg_max(risque_pluie, list_position(mildest_first, risque_pluie)) AS risque_pluie,
    arg_max(risque_chaleur, list_position(mildest_first, risque_chaleur)) AS risque_chaleur,
    arg_max(risque_gel, list_position(mildest_first, risque_gel)) AS risque_gel,
    arg_max(risque_rafale, list_position(mildest_first, risque_rafale)) AS risque_rafale,
    arg_max(risque_humidite, list_position(mildest_first, risque_humidite)) AS risque_humidite,
    max(arrived_at) + INTERVAL 12 HOUR >= max(max(arrived_at)) OVER () AS live
FROM numbered CROSS JOIN label_order
GROUP BY location, spell
