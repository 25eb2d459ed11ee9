SELECT f.message_id, f.location, f.observed_at, f.temperature, max(w.observed_at) AS wet_at
FROM timed_messages f
JOIN timed_messages w
    ON w.location = f.location AND w.observed_at BETWEEN f.observed_at - INTERVAL 6 HOUR AND f.observed_at
WHERE f.temperature BETWEEN -90 AND 0 AND (w.pluie_1h > 0 OR w.risque_pluie = 'probable')
GROUP BY ALL
