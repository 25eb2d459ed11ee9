SELECT location, message_id, observed_at, temperature, vent, humidite, description,
    risque_pluie, risque_chaleur, risque_gel, risque_rafale, risque_humidite
FROM timed_messages
QUALIFY row_number() OVER (PARTITION BY location ORDER BY observed_at DESC, arrived_at DESC, message_id DESC) = 1
