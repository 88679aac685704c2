-- Year in review per athlete from the daily mart (tracked days, CTL, first and last body readings) and from
-- every counted activity of the year, after 2027-01-06 included; rounding half away from zero on exact values.
WITH RECURSIVE counted AS (
  SELECT athlete_id, activity_id, start_date_local, CAST(start_date_local AS DATE) AS d,
         NULLIF(training_load, 0) AS load, ctl, atl
  FROM activity_landed
  WHERE athlete_id IS NOT NULL AND start_date_local IS NOT NULL
    AND CAST(start_date_local AS DATE) >= DATE '2000-01-01'),
seed AS (
  SELECT athlete_id, d AS d0, ctl AS seed_ctl, atl AS seed_atl
  FROM (SELECT *, row_number() OVER (PARTITION BY athlete_id ORDER BY d, start_date_local DESC, activity_id DESC) AS rn
        FROM counted)
  WHERE rn = 1),
day_load AS (SELECT athlete_id, d, sum(load) AS load FROM counted GROUP BY athlete_id, d),
spine AS (
  SELECT s.athlete_id, s.d0, s.seed_ctl, s.seed_atl, CAST(g.day AS DATE) AS day
  FROM seed s, generate_series(CAST(s.d0 AS TIMESTAMP), CAST(greatest(s.d0, DATE '2027-01-06') AS TIMESTAMP),
                               INTERVAL 1 DAY) AS g(day)),
lists AS (
  SELECT sp.athlete_id, sp.d0, sp.seed_ctl, sp.seed_atl, count(*) AS n,
         list(coalesce(l.load, 0) ORDER BY sp.day) AS loads
  FROM spine sp LEFT JOIN day_load l ON l.athlete_id = sp.athlete_id AND l.d = sp.day
  GROUP BY sp.athlete_id, sp.d0, sp.seed_ctl, sp.seed_atl),
steps(athlete_id, t, ctl, atl, prev_ctl, prev_atl) AS (
  SELECT athlete_id, 0, seed_ctl, seed_atl, CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE) FROM lists
  UNION ALL
  SELECT r.athlete_id, r.t + 1, r.ctl + (l.loads[r.t + 2] - r.ctl) / 42, r.atl + (l.loads[r.t + 2] - r.atl) / 7,
         r.ctl, r.atl
  FROM steps r JOIN lists l ON l.athlete_id = r.athlete_id
  WHERE r.t + 1 < l.n),
series AS (
SELECT l.athlete_id, CAST(l.d0 + CAST(r.t AS INTEGER) AS DATE) AS calendar_date,
       CASE WHEN l.d0 > DATE '2027-01-06' THEN NULL ELSE l.loads[r.t + 1] END AS daily_training_load,
       r.ctl, r.atl, r.prev_ctl - r.prev_atl AS tsb
FROM steps r JOIN lists l ON l.athlete_id = r.athlete_id
),
stg AS (
  SELECT athlete_id, CAST(start_date_local AS DATE) AS d, activity_type,
         CAST(moving_time_secs AS DOUBLE) / 60 AS minutes, NULLIF(calories, 0) AS calories,
         distance_m / 1000 AS km, avg_heartrate AS hr, avg_temp_c, min_temp_c, max_temp_c
  FROM activity_landed
  WHERE athlete_id IS NOT NULL AND start_date_local IS NOT NULL
    AND CAST(start_date_local AS DATE) >= DATE '2000-01-01'),
tot AS (
  SELECT athlete_id, d, count(*) AS n, sum(calories) AS cal, sum(km) AS km, sum(minutes) AS minutes,
         sum(hr * minutes) AS hr_num, sum(CASE WHEN hr IS NOT NULL THEN minutes END) AS hr_den,
         avg(avg_temp_c) FILTER (WHERE activity_type IN ('Ride', 'Run', 'TrailRun')) AS g_avg,
         min(min_temp_c) FILTER (WHERE activity_type IN ('Ride', 'Run', 'TrailRun')) AS g_min,
         max(max_temp_c) FILTER (WHERE activity_type IN ('Ride', 'Run', 'TrailRun')) AS g_max,
         count(*) FILTER (WHERE activity_type IN ('Ride', 'Run', 'TrailRun')) AS o_n
  FROM stg GROUP BY athlete_id, d),
joined AS (
  SELECT s.*, coalesce(t.n, 0) AS activity_count, coalesce(t.cal, 0) AS total_calories,
         CASE WHEN coalesce(t.n, 0) > 0 THEN t.km ELSE 0 END AS total_distance_km,
         coalesce(t.minutes, 0) AS total_moving_time_min,
         CASE WHEN t.hr_den <> 0 THEN t.hr_num / t.hr_den END AS avg_heartrate_weighted,
         w.temp_max_c AS location_temp_max_c, w.temp_min_c AS location_temp_min_c,
         w.precipitation_mm, w.wind_speed_max_kmh, t.g_avg AS garmin_avg_temp_c, t.g_min AS garmin_min_temp_c,
         t.g_max AS garmin_max_temp_c, NULLIF(t.o_n, 0) AS outdoor_activity_count,
         b.weight_kg AS w0, b.body_fat_pct AS f0, b.muscle_mass_kg AS m0
  FROM series s
  LEFT JOIN tot t ON t.athlete_id = s.athlete_id AND t.d = s.calendar_date
  LEFT JOIN athletes h ON h.athlete_id = s.athlete_id
  LEFT JOIN weather_landed w ON w.location_id = h.location_id AND w.weather_date = s.calendar_date
  LEFT JOIN body_log b ON b.athlete_id = s.athlete_id AND b.log_date = s.calendar_date),
bands AS (
  SELECT max(target_min) FILTER (WHERE metric = 'exercise_calories') AS cal_lo,
         max(target_max) FILTER (WHERE metric = 'exercise_calories') AS cal_hi,
         max(target_min) FILTER (WHERE metric = 'exercise_minutes') AS min_lo,
         max(target_max) FILTER (WHERE metric = 'exercise_minutes') AS min_hi
  FROM targets WHERE period = 'day'),
daily AS (
  SELECT j.athlete_id, j.calendar_date, j.daily_training_load, j.ctl, j.atl, j.tsb,
         CAST(j.activity_count AS BIGINT) AS activity_count, j.activity_count > 0 AS is_active_day,
         j.total_calories, j.total_distance_km, j.total_moving_time_min, j.avg_heartrate_weighted,
         j.location_temp_max_c, j.location_temp_min_c, j.precipitation_mm, j.wind_speed_max_kmh,
         j.garmin_avg_temp_c, j.garmin_min_temp_c, j.garmin_max_temp_c,
         CAST(j.outdoor_activity_count AS BIGINT) AS outdoor_activity_count,
         CAST(b.cal_lo AS INTEGER) AS exercise_calorie_target_min, CAST(b.cal_hi AS INTEGER) AS exercise_calorie_target_max,
         CASE WHEN j.total_calories < b.cal_lo THEN 'below_target' WHEN j.total_calories > b.cal_hi THEN 'above_target'
              ELSE 'within_target' END AS exercise_calorie_target_status,
         last_value(j.w0 IGNORE NULLS) OVER w AS weight_kg,
         last_value(j.f0 IGNORE NULLS) OVER w AS body_fat_pct,
         last_value(j.m0 IGNORE NULLS) OVER w AS muscle_mass_kg,
         CAST(b.min_lo AS INTEGER) AS exercise_minutes_target_min, CAST(b.min_hi AS INTEGER) AS exercise_minutes_target_max,
         CASE WHEN j.total_moving_time_min < b.min_lo THEN 'below_target'
              WHEN j.total_moving_time_min > b.min_hi THEN 'above_target' ELSE 'within_target' END
           AS exercise_minutes_target_status
  FROM joined j, bands b
  WINDOW w AS (PARTITION BY j.athlete_id ORDER BY j.calendar_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
y AS (
  SELECT athlete_id, CAST(year(calendar_date) AS INTEGER) AS year, count(*) AS days_tracked,
         min(calendar_date) AS first_tracked_date, max(calendar_date) AS last_tracked_date,
         count(*) FILTER (WHERE is_active_day) AS active_days,
         CAST(round(sum(CAST(total_distance_km AS DECIMAL(38,12))), 1) AS DOUBLE) AS total_distance_km,
         sum(total_calories) AS total_calories,
         sum(CAST(round(total_moving_time_min * 60) AS BIGINT)) AS secs,
         CASE WHEN count(ctl) > 0 THEN sign(CAST(sum(CAST(ctl AS DECIMAL(38,12))) * CAST(1000000000000 AS HUGEINT) AS HUGEINT)) * ((2 * abs(CAST(sum(CAST(ctl AS DECIMAL(38,12))) * CAST(1000000000000 AS HUGEINT) AS HUGEINT)) * 10 + count(ctl) * 1000000000000) // (2 * count(ctl) * 1000000000000)) / 10.0 END AS avg_ctl,
         CAST(round(CAST(max(ctl) AS DECIMAL(38,12)), 1) AS DOUBLE) AS peak_ctl,
         arg_min(weight_kg, calendar_date) FILTER (WHERE weight_kg IS NOT NULL) AS start_weight_kg,
         arg_max(weight_kg, calendar_date) FILTER (WHERE weight_kg IS NOT NULL) AS end_weight_kg,
         arg_min(body_fat_pct, calendar_date) FILTER (WHERE body_fat_pct IS NOT NULL) AS start_body_fat_pct,
         arg_max(body_fat_pct, calendar_date) FILTER (WHERE body_fat_pct IS NOT NULL) AS end_body_fat_pct,
         arg_min(muscle_mass_kg, calendar_date) FILTER (WHERE muscle_mass_kg IS NOT NULL) AS start_muscle_mass_kg,
         arg_max(muscle_mass_kg, calendar_date) FILTER (WHERE muscle_mass_kg IS NOT NULL) AS end_muscle_mass_kg
  FROM daily GROUP BY ALL),
acts AS (
  SELECT athlete_id, CAST(year(CAST(start_date_local AS DATE)) AS INTEGER) AS year, count(*) AS total_activities,
         count(DISTINCT activity_type) AS distinct_activity_types,
         CAST(round(sum(CAST(elevation_gain_m AS DECIMAL(38,12))), 0) AS DOUBLE) AS total_elevation_gain_m,
         max(moving_time_secs) AS max_secs,
         CAST(round(max(CAST(distance_m / 1000 AS DECIMAL(38,12))), 1) AS DOUBLE) AS longest_distance_km,
         CAST(round(sum(CAST(NULLIF(training_load, 0) AS DECIMAL(38,12))), 0) AS DOUBLE) AS total_training_load
  FROM activity_landed
  WHERE athlete_id IS NOT NULL AND start_date_local IS NOT NULL
    AND CAST(start_date_local AS DATE) >= DATE '2000-01-01'
  GROUP BY ALL)
SELECT y.athlete_id, y.year, make_date(y.year, 1, 1) AS year_start, y.days_tracked, y.first_tracked_date,
       y.last_tracked_date, y.active_days,
       ((2 * y.active_days * 1000 + y.days_tracked) // (2 * y.days_tracked)) / 1000.0 AS active_day_rate,
       y.total_distance_km, y.total_calories, ((20 * y.secs + 3600) // 7200) / 10.0 AS total_moving_time_hours,
       y.avg_ctl, y.peak_ctl, y.start_weight_kg, y.end_weight_kg, y.start_body_fat_pct, y.end_body_fat_pct,
       y.start_muscle_mass_kg, y.end_muscle_mass_kg, coalesce(a.total_activities, 0) AS total_activities,
       a.distinct_activity_types, a.total_elevation_gain_m,
       ((200 * a.max_secs + 3600) // 7200) / 100.0 AS longest_activity_hours,
       a.longest_distance_km, a.total_training_load
FROM y LEFT JOIN acts a ON a.athlete_id = y.athlete_id AND a.year = y.year
