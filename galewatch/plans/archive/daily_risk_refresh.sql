SELECT location, day, count(*) AS observations,
    arg_max(risque_pluie, list_position(mildest_first, risque_pluie)) AS risque_pluie,
    arg_max(risque_chaleur, list_position(mildest_first, risque_chaleur)) AS risque_chaleur,
    arg_max(risque_gel, list_position(mildest_first, risque_gel)) AS risque_gel,
    arg_max(risque_rafale, list_position(mildest_first, risque_rafale)) AS risque_rafale,
    arg_max(risque_humidite, list_position(mildest_first, risque_humidite)) AS risque_humidite
FROM latest_observations CROSS JOIN label_order
GROUP BY location, day
