-- Key tests of every mart built in SQL: NULL key columns and repeated keys; empty when all pass.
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
wk_p AS (
  SELECT athlete_id, CAST(date_trunc('week', calendar_date) AS DATE) AS week_start,
         count(*) AS days, count(*) FILTER (WHERE is_active_day) AS active_days,
         sum(total_distance_km) AS total_distance_km,
         count(*) FILTER (WHERE is_active_day AND total_distance_km IS NULL) AS active_days_missing_distance,
         sum(total_calories) AS total_calories,
         sum(CAST(round(total_moving_time_min * 60) AS BIGINT)) AS secs,
         sum(total_moving_time_min * avg_heartrate_weighted) AS hr_num,
         sum(CASE WHEN avg_heartrate_weighted IS NOT NULL THEN total_moving_time_min END) AS hr_den,
         CASE WHEN count(ctl) > 0 THEN sign(CAST(sum(CAST(ctl AS DECIMAL(38,12))) * CAST(1000000000000 AS HUGEINT) AS HUGEINT)) * ((2 * abs(CAST(sum(CAST(ctl AS DECIMAL(38,12))) * CAST(1000000000000 AS HUGEINT) AS HUGEINT)) * 100 + count(ctl) * 1000000000000) // (2 * count(ctl) * 1000000000000)) / 100.0 END AS avg_ctl,
         CASE WHEN count(atl) > 0 THEN sign(CAST(sum(CAST(atl AS DECIMAL(38,12))) * CAST(1000000000000 AS HUGEINT) AS HUGEINT)) * ((2 * abs(CAST(sum(CAST(atl AS DECIMAL(38,12))) * CAST(1000000000000 AS HUGEINT) AS HUGEINT)) * 100 + count(atl) * 1000000000000) // (2 * count(atl) * 1000000000000)) / 100.0 END AS avg_atl,
         CASE WHEN count(tsb) > 0 THEN sign(CAST(sum(CAST(tsb AS DECIMAL(38,12))) * CAST(1000000000000 AS HUGEINT) AS HUGEINT)) * ((2 * abs(CAST(sum(CAST(tsb AS DECIMAL(38,12))) * CAST(1000000000000 AS HUGEINT) AS HUGEINT)) * 100 + count(tsb) * 1000000000000) // (2 * count(tsb) * 1000000000000)) / 100.0 END AS avg_tsb,
         CASE WHEN count(weight_kg) > 0 THEN sign(CAST(sum(CAST(weight_kg AS DECIMAL(38,2))) * CAST(100 AS HUGEINT) AS HUGEINT)) * ((2 * abs(CAST(sum(CAST(weight_kg AS DECIMAL(38,2))) * CAST(100 AS HUGEINT) AS HUGEINT)) * 10 + count(weight_kg) * 100) // (2 * count(weight_kg) * 100)) / 10.0 END AS avg_weight_kg,
         CASE WHEN count(body_fat_pct) > 0 THEN sign(CAST(sum(CAST(body_fat_pct AS DECIMAL(38,1))) * CAST(10 AS HUGEINT) AS HUGEINT)) * ((2 * abs(CAST(sum(CAST(body_fat_pct AS DECIMAL(38,1))) * CAST(10 AS HUGEINT) AS HUGEINT)) * 10 + count(body_fat_pct) * 10) // (2 * count(body_fat_pct) * 10)) / 10.0 END AS avg_body_fat_pct,
         CASE WHEN count(muscle_mass_kg) > 0 THEN sign(CAST(sum(CAST(muscle_mass_kg AS DECIMAL(38,2))) * CAST(100 AS HUGEINT) AS HUGEINT)) * ((2 * abs(CAST(sum(CAST(muscle_mass_kg AS DECIMAL(38,2))) * CAST(100 AS HUGEINT) AS HUGEINT)) * 10 + count(muscle_mass_kg) * 100) // (2 * count(muscle_mass_kg) * 100)) / 10.0 END AS avg_muscle_mass_kg,
         CASE WHEN count(location_temp_max_c) > 0 THEN sign(CAST(sum(CAST(location_temp_max_c AS DECIMAL(38,12))) * CAST(1000000000000 AS HUGEINT) AS HUGEINT)) * ((2 * abs(CAST(sum(CAST(location_temp_max_c AS DECIMAL(38,12))) * CAST(1000000000000 AS HUGEINT) AS HUGEINT)) * 10 + count(location_temp_max_c) * 1000000000000) // (2 * count(location_temp_max_c) * 1000000000000)) / 10.0 END AS avg_location_temp_max_c,
         CASE WHEN count(location_temp_min_c) > 0 THEN sign(CAST(sum(CAST(location_temp_min_c AS DECIMAL(38,12))) * CAST(1000000000000 AS HUGEINT) AS HUGEINT)) * ((2 * abs(CAST(sum(CAST(location_temp_min_c AS DECIMAL(38,12))) * CAST(1000000000000 AS HUGEINT) AS HUGEINT)) * 10 + count(location_temp_min_c) * 1000000000000) // (2 * count(location_temp_min_c) * 1000000000000)) / 10.0 END AS avg_location_temp_min_c,
         CAST(round(sum(CAST(precipitation_mm AS DECIMAL(38,12))), 1) AS DOUBLE) AS total_precipitation_mm
  FROM daily GROUP BY ALL),
wk_pb AS (
  SELECT max(target_min) FILTER (WHERE metric = 'exercise_calories') AS cal_lo,
         max(target_max) FILTER (WHERE metric = 'exercise_calories') AS cal_hi,
         max(target_min) FILTER (WHERE metric = 'exercise_minutes') AS min_lo,
         max(target_max) FILTER (WHERE metric = 'exercise_minutes') AS min_hi
  FROM targets WHERE period = 'week'),
wk_mart AS (SELECT wk_p.athlete_id, wk_p.week_start, wk_p.days AS days_in_week, wk_p.active_days,
       ((2 * wk_p.active_days * 1000 + wk_p.days) // (2 * wk_p.days)) / 1000.0 AS active_day_rate,
       wk_p.total_distance_km, wk_p.active_days_missing_distance, wk_p.total_calories,
       ((20 * wk_p.secs + 3600) // 7200) / 10.0 AS total_moving_time_hours,
       CASE WHEN wk_p.hr_den <> 0 THEN wk_p.hr_num / wk_p.hr_den END AS avg_heartrate_weighted,
       wk_p.avg_ctl, wk_p.avg_atl, wk_p.avg_tsb, wk_p.avg_weight_kg, wk_p.avg_body_fat_pct, wk_p.avg_muscle_mass_kg,
       wk_p.avg_location_temp_max_c, wk_p.avg_location_temp_min_c, wk_p.total_precipitation_mm,
       CAST(wk_pb.cal_lo AS INTEGER) AS exercise_calorie_target_min, CAST(wk_pb.cal_hi AS INTEGER) AS exercise_calorie_target_max,
       CASE WHEN wk_p.total_calories < wk_pb.cal_lo THEN 'below_target' WHEN wk_p.total_calories > wk_pb.cal_hi THEN 'above_target'
            ELSE 'within_target' END AS exercise_calorie_target_status,
       CAST(wk_pb.min_lo AS INTEGER) AS exercise_minutes_target_min, CAST(wk_pb.min_hi AS INTEGER) AS exercise_minutes_target_max,
       CASE WHEN ((20 * wk_p.secs + 3600) // 7200) * 6 < wk_pb.min_lo THEN 'below_target'
            WHEN ((20 * wk_p.secs + 3600) // 7200) * 6 > wk_pb.min_hi THEN 'above_target'
            ELSE 'within_target' END AS exercise_minutes_target_status
FROM wk_p, wk_pb),
mo_p AS (
  SELECT athlete_id, CAST(date_trunc('month', calendar_date) AS DATE) AS month,
         count(*) AS days, count(*) FILTER (WHERE is_active_day) AS active_days,
         sum(total_distance_km) AS total_distance_km,
         count(*) FILTER (WHERE is_active_day AND total_distance_km IS NULL) AS active_days_missing_distance,
         sum(total_calories) AS total_calories,
         sum(CAST(round(total_moving_time_min * 60) AS BIGINT)) AS secs,
         sum(total_moving_time_min * avg_heartrate_weighted) AS hr_num,
         sum(CASE WHEN avg_heartrate_weighted IS NOT NULL THEN total_moving_time_min END) AS hr_den,
         CASE WHEN count(ctl) > 0 THEN sign(CAST(sum(CAST(ctl AS DECIMAL(38,12))) * CAST(1000000000000 AS HUGEINT) AS HUGEINT)) * ((2 * abs(CAST(sum(CAST(ctl AS DECIMAL(38,12))) * CAST(1000000000000 AS HUGEINT) AS HUGEINT)) * 100 + count(ctl) * 1000000000000) // (2 * count(ctl) * 1000000000000)) / 100.0 END AS avg_ctl,
         CASE WHEN count(atl) > 0 THEN sign(CAST(sum(CAST(atl AS DECIMAL(38,12))) * CAST(1000000000000 AS HUGEINT) AS HUGEINT)) * ((2 * abs(CAST(sum(CAST(atl AS DECIMAL(38,12))) * CAST(1000000000000 AS HUGEINT) AS HUGEINT)) * 100 + count(atl) * 1000000000000) // (2 * count(atl) * 1000000000000)) / 100.0 END AS avg_atl,
         CASE WHEN count(tsb) > 0 THEN sign(CAST(sum(CAST(tsb AS DECIMAL(38,12))) * CAST(1000000000000 AS HUGEINT) AS HUGEINT)) * ((2 * abs(CAST(sum(CAST(tsb AS DECIMAL(38,12))) * CAST(1000000000000 AS HUGEINT) AS HUGEINT)) * 100 + count(tsb) * 1000000000000) // (2 * count(tsb) * 1000000000000)) / 100.0 END AS avg_tsb,
         CASE WHEN count(weight_kg) > 0 THEN sign(CAST(sum(CAST(weight_kg AS DECIMAL(38,2))) * CAST(100 AS HUGEINT) AS HUGEINT)) * ((2 * abs(CAST(sum(CAST(weight_kg AS DECIMAL(38,2))) * CAST(100 AS HUGEINT) AS HUGEINT)) * 10 + count(weight_kg) * 100) // (2 * count(weight_kg) * 100)) / 10.0 END AS avg_weight_kg,
         CASE WHEN count(body_fat_pct) > 0 THEN sign(CAST(sum(CAST(body_fat_pct AS DECIMAL(38,1))) * CAST(10 AS HUGEINT) AS HUGEINT)) * ((2 * abs(CAST(sum(CAST(body_fat_pct AS DECIMAL(38,1))) * CAST(10 AS HUGEINT) AS HUGEINT)) * 10 + count(body_fat_pct) * 10) // (2 * count(body_fat_pct) * 10)) / 10.0 END AS avg_body_fat_pct,
         CASE WHEN count(muscle_mass_kg) > 0 THEN sign(CAST(sum(CAST(muscle_mass_kg AS DECIMAL(38,2))) * CAST(100 AS HUGEINT) AS HUGEINT)) * ((2 * abs(CAST(sum(CAST(muscle_mass_kg AS DECIMAL(38,2))) * CAST(100 AS HUGEINT) AS HUGEINT)) * 10 + count(muscle_mass_kg) * 100) // (2 * count(muscle_mass_kg) * 100)) / 10.0 END AS avg_muscle_mass_kg,
         CASE WHEN count(location_temp_max_c) > 0 THEN sign(CAST(sum(CAST(location_temp_max_c AS DECIMAL(38,12))) * CAST(1000000000000 AS HUGEINT) AS HUGEINT)) * ((2 * abs(CAST(sum(CAST(location_temp_max_c AS DECIMAL(38,12))) * CAST(1000000000000 AS HUGEINT) AS HUGEINT)) * 10 + count(location_temp_max_c) * 1000000000000) // (2 * count(location_temp_max_c) * 1000000000000)) / 10.0 END AS avg_location_temp_max_c,
         CASE WHEN count(location_temp_min_c) > 0 THEN sign(CAST(sum(CAST(location_temp_min_c AS DECIMAL(38,12))) * CAST(1000000000000 AS HUGEINT) AS HUGEINT)) * ((2 * abs(CAST(sum(CAST(location_temp_min_c AS DECIMAL(38,12))) * CAST(1000000000000 AS HUGEINT) AS HUGEINT)) * 10 + count(location_temp_min_c) * 1000000000000) // (2 * count(location_temp_min_c) * 1000000000000)) / 10.0 END AS avg_location_temp_min_c,
         CAST(round(sum(CAST(precipitation_mm AS DECIMAL(38,12))), 1) AS DOUBLE) AS total_precipitation_mm
  FROM daily GROUP BY ALL),
mo_pb AS (
  SELECT max(target_min) FILTER (WHERE metric = 'exercise_calories') AS cal_lo,
         max(target_max) FILTER (WHERE metric = 'exercise_calories') AS cal_hi,
         max(target_min) FILTER (WHERE metric = 'exercise_minutes') AS min_lo,
         max(target_max) FILTER (WHERE metric = 'exercise_minutes') AS min_hi
  FROM targets WHERE period = 'month'),
mo_mart AS (SELECT mo_p.athlete_id, mo_p.month, mo_p.days AS days_in_month, mo_p.active_days,
       ((2 * mo_p.active_days * 1000 + mo_p.days) // (2 * mo_p.days)) / 1000.0 AS active_day_rate,
       mo_p.total_distance_km, mo_p.active_days_missing_distance, mo_p.total_calories,
       ((20 * mo_p.secs + 3600) // 7200) / 10.0 AS total_moving_time_hours,
       CASE WHEN mo_p.hr_den <> 0 THEN mo_p.hr_num / mo_p.hr_den END AS avg_heartrate_weighted,
       mo_p.avg_ctl, mo_p.avg_atl, mo_p.avg_tsb, mo_p.avg_weight_kg, mo_p.avg_body_fat_pct, mo_p.avg_muscle_mass_kg,
       mo_p.avg_location_temp_max_c, mo_p.avg_location_temp_min_c, mo_p.total_precipitation_mm,
       CAST(mo_pb.cal_lo AS INTEGER) AS exercise_calorie_target_min, CAST(mo_pb.cal_hi AS INTEGER) AS exercise_calorie_target_max,
       CASE WHEN mo_p.total_calories < mo_pb.cal_lo THEN 'below_target' WHEN mo_p.total_calories > mo_pb.cal_hi THEN 'above_target'
            ELSE 'within_target' END AS exercise_calorie_target_status,
       CAST(mo_pb.min_lo AS INTEGER) AS exercise_minutes_target_min, CAST(mo_pb.min_hi AS INTEGER) AS exercise_minutes_target_max,
       CASE WHEN ((20 * mo_p.secs + 3600) // 7200) * 6 < mo_pb.min_lo THEN 'below_target'
            WHEN ((20 * mo_p.secs + 3600) // 7200) * 6 > mo_pb.min_hi THEN 'above_target'
            ELSE 'within_target' END AS exercise_minutes_target_status
FROM mo_p, mo_pb),
yr_y AS (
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
yr_acts AS (
  SELECT athlete_id, CAST(year(CAST(start_date_local AS DATE)) AS INTEGER) AS year, count(*) AS total_activities,
         count(DISTINCT activity_type) AS distinct_activity_types,
         CAST(round(sum(CAST(elevation_gain_m AS DECIMAL(38,12))), 0) AS DOUBLE) AS total_elevation_gain_m,
         max(moving_time_secs) AS max_secs,
         CAST(round(max(CAST(distance_m / 1000 AS DECIMAL(38,12))), 1) AS DOUBLE) AS longest_distance_km,
         CAST(round(sum(CAST(NULLIF(training_load, 0) AS DECIMAL(38,12))), 0) AS DOUBLE) AS total_training_load
  FROM activity_landed
  WHERE athlete_id IS NOT NULL AND start_date_local IS NOT NULL
    AND CAST(start_date_local AS DATE) >= DATE '2000-01-01'
  GROUP BY ALL),
yr_mart AS (SELECT yr_y.athlete_id, yr_y.year, make_date(yr_y.year, 1, 1) AS year_start, yr_y.days_tracked, yr_y.first_tracked_date,
       yr_y.last_tracked_date, yr_y.active_days,
       ((2 * yr_y.active_days * 1000 + yr_y.days_tracked) // (2 * yr_y.days_tracked)) / 1000.0 AS active_day_rate,
       yr_y.total_distance_km, yr_y.total_calories, ((20 * yr_y.secs + 3600) // 7200) / 10.0 AS total_moving_time_hours,
       yr_y.avg_ctl, yr_y.peak_ctl, yr_y.start_weight_kg, yr_y.end_weight_kg, yr_y.start_body_fat_pct, yr_y.end_body_fat_pct,
       yr_y.start_muscle_mass_kg, yr_y.end_muscle_mass_kg, coalesce(a.total_activities, 0) AS total_activities,
       a.distinct_activity_types, a.total_elevation_gain_m,
       ((200 * a.max_secs + 3600) // 7200) / 100.0 AS longest_activity_hours,
       a.longest_distance_km, a.total_training_load
FROM yr_y LEFT JOIN yr_acts a ON a.athlete_id = yr_y.athlete_id AND a.year = yr_y.year),
diary AS (SELECT activity_id FROM activity_landed)
SELECT 'load_series' AS mart, 'not_null' AS test, 'athlete_id' AS key_column, CAST(NULL AS VARCHAR) AS key_value, count(*) AS rows FROM series WHERE athlete_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'load_series' AS mart, 'not_null' AS test, 'calendar_date' AS key_column, CAST(NULL AS VARCHAR) AS key_value, count(*) AS rows FROM series WHERE calendar_date IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'load_series', 'unique', 'athlete_id|calendar_date', CAST(athlete_id AS VARCHAR) || '|' || CAST(calendar_date AS VARCHAR), count(*) FROM series WHERE athlete_id IS NOT NULL AND calendar_date IS NOT NULL GROUP BY athlete_id, calendar_date HAVING count(*) > 1
UNION ALL
SELECT 'daily_mart' AS mart, 'not_null' AS test, 'athlete_id' AS key_column, CAST(NULL AS VARCHAR) AS key_value, count(*) AS rows FROM daily WHERE athlete_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'daily_mart' AS mart, 'not_null' AS test, 'calendar_date' AS key_column, CAST(NULL AS VARCHAR) AS key_value, count(*) AS rows FROM daily WHERE calendar_date IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'daily_mart', 'unique', 'athlete_id|calendar_date', CAST(athlete_id AS VARCHAR) || '|' || CAST(calendar_date AS VARCHAR), count(*) FROM daily WHERE athlete_id IS NOT NULL AND calendar_date IS NOT NULL GROUP BY athlete_id, calendar_date HAVING count(*) > 1
UNION ALL
SELECT 'weekly_mart' AS mart, 'not_null' AS test, 'athlete_id' AS key_column, CAST(NULL AS VARCHAR) AS key_value, count(*) AS rows FROM wk_mart WHERE athlete_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'weekly_mart' AS mart, 'not_null' AS test, 'week_start' AS key_column, CAST(NULL AS VARCHAR) AS key_value, count(*) AS rows FROM wk_mart WHERE week_start IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'weekly_mart', 'unique', 'athlete_id|week_start', CAST(athlete_id AS VARCHAR) || '|' || CAST(week_start AS VARCHAR), count(*) FROM wk_mart WHERE athlete_id IS NOT NULL AND week_start IS NOT NULL GROUP BY athlete_id, week_start HAVING count(*) > 1
UNION ALL
SELECT 'monthly_mart' AS mart, 'not_null' AS test, 'athlete_id' AS key_column, CAST(NULL AS VARCHAR) AS key_value, count(*) AS rows FROM mo_mart WHERE athlete_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'monthly_mart' AS mart, 'not_null' AS test, 'month' AS key_column, CAST(NULL AS VARCHAR) AS key_value, count(*) AS rows FROM mo_mart WHERE month IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'monthly_mart', 'unique', 'athlete_id|month', CAST(athlete_id AS VARCHAR) || '|' || CAST(month AS VARCHAR), count(*) FROM mo_mart WHERE athlete_id IS NOT NULL AND month IS NOT NULL GROUP BY athlete_id, month HAVING count(*) > 1
UNION ALL
SELECT 'yearly_mart' AS mart, 'not_null' AS test, 'athlete_id' AS key_column, CAST(NULL AS VARCHAR) AS key_value, count(*) AS rows FROM yr_mart WHERE athlete_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'yearly_mart' AS mart, 'not_null' AS test, 'year' AS key_column, CAST(NULL AS VARCHAR) AS key_value, count(*) AS rows FROM yr_mart WHERE year IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'yearly_mart', 'unique', 'athlete_id|year', CAST(athlete_id AS VARCHAR) || '|' || CAST(year AS VARCHAR), count(*) FROM yr_mart WHERE athlete_id IS NOT NULL AND year IS NOT NULL GROUP BY athlete_id, year HAVING count(*) > 1
UNION ALL
SELECT 'activity_diary' AS mart, 'not_null' AS test, 'activity_id' AS key_column, CAST(NULL AS VARCHAR) AS key_value, count(*) AS rows FROM diary WHERE activity_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'activity_diary', 'unique', 'activity_id', CAST(activity_id AS VARCHAR), count(*) FROM diary WHERE activity_id IS NOT NULL GROUP BY activity_id HAVING count(*) > 1
