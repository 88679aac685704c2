-- Size of the trailing 90-day test period and active rates per athlete.
WITH counted AS (
  SELECT athlete_id, CAST(start_date_local AS DATE) AS d, activity_type, moving_time_secs
  FROM activity_landed
  WHERE athlete_id IS NOT NULL AND start_date_local IS NOT NULL
    AND CAST(start_date_local AS DATE) >= DATE '2000-01-01'),
firsts AS (SELECT athlete_id, min(d) AS d0 FROM counted GROUP BY athlete_id),
spine AS (
  SELECT f.athlete_id, CAST(g.day AS DATE) AS calendar_date
  FROM firsts f, generate_series(CAST(f.d0 AS TIMESTAMP), CAST(greatest(f.d0, DATE '2027-01-06') AS TIMESTAMP),
                                 INTERVAL 1 DAY) AS g(day)),
day_acts AS (
  SELECT athlete_id, d, count(*) AS n, sum(CAST(moving_time_secs AS DOUBLE) / 60) AS minutes,
         count(*) FILTER (WHERE activity_type IN ('Ride', 'Run', 'TrailRun')) AS o_n
  FROM counted GROUP BY athlete_id, d),
daily AS (
  SELECT s.athlete_id, s.calendar_date, coalesce(a.n, 0) AS activity_count, coalesce(a.n, 0) > 0 AS is_active_day,
         coalesce(a.minutes, 0) AS total_moving_time_min, NULLIF(a.o_n, 0) AS outdoor_activity_count,
         w.temp_max_c AS location_temp_max_c, w.precipitation_mm
  FROM spine s
  LEFT JOIN day_acts a ON a.athlete_id = s.athlete_id AND a.d = s.calendar_date
  LEFT JOIN athletes h ON h.athlete_id = s.athlete_id
  LEFT JOIN weather_landed w ON w.location_id = h.location_id AND w.weather_date = s.calendar_date)
, h AS (SELECT athlete_id, max(calendar_date) AS last_date FROM daily GROUP BY athlete_id)
SELECT d.athlete_id, count(*) AS total_days, CAST(h.last_date - 89 AS DATE) AS test_start, h.last_date,
       count(*) FILTER (WHERE d.calendar_date >= h.last_date - 89) AS test_days,
       avg(CAST(d.is_active_day AS INTEGER)) AS active_rate_all,
       avg(CAST(d.is_active_day AS INTEGER)) FILTER (WHERE d.calendar_date >= h.last_date - 89) AS active_rate_test,
       count(*) FILTER (WHERE d.calendar_date >= h.last_date - 89 AND d.is_active_day) AS active_test_days
FROM daily d JOIN h ON h.athlete_id = d.athlete_id
GROUP BY d.athlete_id, h.last_date
