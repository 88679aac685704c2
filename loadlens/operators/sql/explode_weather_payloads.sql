-- One row per weather fetch and day of its parallel arrays; fetches without daily data or with
-- a measure array of another length than time give no rows.
WITH ok AS (
  SELECT * FROM weather_payloads
  WHERE daily IS NOT NULL AND daily.time IS NOT NULL
    AND len(daily.temperature_2m_max) = len(daily.time) AND len(daily.temperature_2m_min) = len(daily.time)
    AND len(daily.precipitation_sum) = len(daily.time) AND len(daily.wind_speed_10m_max) = len(daily.time)),
days AS (
  SELECT fetch_id, location_id, fetched_at, latitude, longitude, daily, generate_subscripts(daily.time, 1) AS i
  FROM ok)
SELECT fetch_id, location_id, fetched_at, TRY_CAST(daily.time[i] AS DATE) AS weather_date, latitude, longitude,
       daily.temperature_2m_max[i] AS temp_max_c, daily.temperature_2m_min[i] AS temp_min_c,
       daily.precipitation_sum[i] AS precipitation_mm, daily.wind_speed_10m_max[i] AS wind_speed_max_kmh,
       CAST(json_object('date', daily.time[i], 'temperature_2m_max', daily.temperature_2m_max[i],
                        'temperature_2m_min', daily.temperature_2m_min[i],
                        'precipitation_sum', daily.precipitation_sum[i],
                        'wind_speed_10m_max', daily.wind_speed_10m_max[i]) AS VARCHAR) AS raw_json
FROM days
