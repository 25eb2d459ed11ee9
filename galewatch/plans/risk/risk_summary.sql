SELECT location, max(timestamp) AS timestamp,
    max(risque_pluie) AS risque_pluie,
    max(risque_chaleur) AS risque_chaleur,
    max(risque_gel) AS risque_gel,
    max(risque_rafale) AS risque_rafale,
    max(risque_humidite) AS risque_humidite
FROM labelled_observations
GROUP BY location
