WITH peaks AS (
  SELECT day, 'chaleur' AS hazard, location, temperature_high AS peak, -peak AS place
  FROM daily_weather_summary WHERE temperature_high >= 27
  UNION ALL
  SELECT day, 'gel', location, temperature_low, temperature_low FROM daily_weather_summary WHERE temperature_low <= 0
  UNION ALL
  SELECT day, 'rafale', location, vent_high, -vent_high FROM daily_weather_summary WHERE vent_high >= 30)
SELECT day, hazard, (row_number() OVER (PARTITION BY day, hazard ORDER BY place, location))::INT AS rank,
    location, peak
FROM peaks
QUALIFY rank <= 10
