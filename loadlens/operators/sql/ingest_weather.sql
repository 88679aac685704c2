-- Weather fetches upserted into the landed weather table at 2027-01-06 00:00 UTC: per day the last fetch
-- (by fetched_at, fetch_id) supplies the measures and raw_json, the first keeps its coordinates.
WITH ok AS (
  SELECT * FROM weather_payloads
  WHERE daily IS NOT NULL AND daily.time IS NOT NULL
    AND len(daily.temperature_2m_max) = len(daily.time) AND len(daily.temperature_2m_min) = len(daily.time)
    AND len(daily.precipitation_sum) = len(daily.time) AND len(daily.wind_speed_10m_max) = len(daily.time)),
days AS (
  SELECT fetch_id, location_id, fetched_at, latitude, longitude, daily, generate_subscripts(daily.time, 1) AS i
  FROM ok),
ex AS (
  SELECT fetch_id, location_id, fetched_at, TRY_CAST(daily.time[i] AS DATE) AS weather_date, latitude, longitude,
       daily.temperature_2m_max[i] AS temp_max_c, daily.temperature_2m_min[i] AS temp_min_c,
       daily.precipitation_sum[i] AS precipitation_mm, daily.wind_speed_10m_max[i] AS wind_speed_max_kmh,
       CAST(json_object('date', daily.time[i], 'temperature_2m_max', daily.temperature_2m_max[i],
                        'temperature_2m_min', daily.temperature_2m_min[i],
                        'precipitation_sum', daily.precipitation_sum[i],
                        'wind_speed_10m_max', daily.wind_speed_10m_max[i]) AS VARCHAR) AS raw_json
FROM days),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY location_id, weather_date ORDER BY fetched_at DESC, fetch_id DESC) AS rl,
            row_number() OVER (PARTITION BY location_id, weather_date ORDER BY fetched_at, fetch_id) AS rf
  FROM ex),
lst AS (SELECT * FROM ranked WHERE rl = 1),
fst AS (SELECT location_id, weather_date, latitude, longitude FROM ranked WHERE rf = 1)
SELECT w.location_id, w.weather_date, w.latitude, w.longitude,
       CASE WHEN l.location_id IS NULL THEN w.temp_max_c ELSE l.temp_max_c END AS temp_max_c,
       CASE WHEN l.location_id IS NULL THEN w.temp_min_c ELSE l.temp_min_c END AS temp_min_c,
       CASE WHEN l.location_id IS NULL THEN w.precipitation_mm ELSE l.precipitation_mm END AS precipitation_mm,
       CASE WHEN l.location_id IS NULL THEN w.wind_speed_max_kmh ELSE l.wind_speed_max_kmh END AS wind_speed_max_kmh,
       CASE WHEN l.location_id IS NULL THEN w.raw_json ELSE l.raw_json END AS raw_json,
       CASE WHEN l.location_id IS NULL THEN w.pulled_at ELSE TIMESTAMPTZ '2027-01-06 00:00:00+00' END AS pulled_at
FROM weather_landed w
LEFT JOIN lst l ON l.location_id = w.location_id AND l.weather_date = w.weather_date
UNION ALL
SELECT l.location_id, l.weather_date, f.latitude, f.longitude, l.temp_max_c, l.temp_min_c, l.precipitation_mm,
       l.wind_speed_max_kmh, l.raw_json, TIMESTAMPTZ '2027-01-06 00:00:00+00'
FROM lst l JOIN fst f ON f.location_id = l.location_id AND f.weather_date = l.weather_date
WHERE NOT EXISTS (SELECT 1 FROM weather_landed w WHERE w.location_id = l.location_id AND w.weather_date = l.weather_date)
