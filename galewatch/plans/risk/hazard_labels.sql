SELECT obs_id, location, risque_pluie, risque_chaleur, risque_gel, risque_rafale, risque_humidite
FROM labelled_observations
