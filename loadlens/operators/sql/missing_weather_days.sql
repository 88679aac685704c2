-- Dates inside each location's window without a landed weather row.
WITH f AS (
  SELECT h.location_id, min(CAST(a.start_date_local AS DATE)) AS first_date
  FROM activity_landed a JOIN athletes h ON h.athlete_id = a.athlete_id
  WHERE a.athlete_id IS NOT NULL AND a.start_date_local IS NOT NULL AND h.location_id IS NOT NULL
    AND CAST(a.start_date_local AS DATE) >= DATE '2000-01-01'
  GROUP BY h.location_id),
days AS (
  SELECT f.location_id, CAST(g.d AS DATE) AS weather_date
  FROM f, generate_series(CAST(f.first_date AS TIMESTAMP), TIMESTAMP '2027-01-06', INTERVAL 1 DAY) AS g(d)
  WHERE f.first_date <= DATE '2027-01-06')
SELECT d.location_id, d.weather_date FROM days d
WHERE NOT EXISTS (SELECT 1 FROM weather_landed w WHERE w.location_id = d.location_id AND w.weather_date = d.weather_date)
