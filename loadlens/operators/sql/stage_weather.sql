-- Weather days of each athlete's home location.
SELECT a.athlete_id, w.location_id, w.weather_date, w.latitude, w.longitude, w.temp_max_c, w.temp_min_c,
       w.precipitation_mm, w.wind_speed_max_kmh, w.pulled_at
FROM athletes a JOIN weather_landed w ON w.location_id = a.location_id
