-- Row count and NULL count of every column of the activity diary and the daily mart.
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
diary AS (
  SELECT activity_id, athlete_id, name AS activity_name, activity_type, trainer, start_date_local,
         CAST(start_date_local AS DATE) AS activity_date, rpad(strftime(start_date_local, '%A'), 9, ' ') AS day_of_week,
         CAST(moving_time_secs AS DOUBLE) / 60 AS moving_time_min, CAST(elapsed_time_secs AS DOUBLE) / 60 AS elapsed_time_min,
         distance_m / 1000 AS distance_km, elevation_gain_m, NULLIF(avg_speed_mps, 0) * 3.6 AS avg_speed_kph,
         NULLIF(avg_cadence, 0) AS avg_cadence, avg_heartrate, max_heartrate, avg_watts,
         NULLIF(weighted_avg_watts, 0) AS weighted_avg_watts, ftp_at_activity, intensity, efficiency_factor, decoupling,
         trimp, NULLIF(training_load, 0) AS training_load, ctl AS ctl_intervals, atl AS atl_intervals,
         NULLIF(calories, 0) AS calories, avg_temp_c, min_temp_c, max_temp_c
  FROM activity_landed),
counts AS (
  SELECT 'activity_diary' AS dataset, 'activity_id' AS column_name, count(*) AS rows, count(*) - count(activity_id) AS nulls FROM diary
  UNION ALL SELECT 'activity_diary' AS dataset, 'athlete_id' AS column_name, count(*) AS rows, count(*) - count(athlete_id) AS nulls FROM diary
  UNION ALL SELECT 'activity_diary' AS dataset, 'activity_name' AS column_name, count(*) AS rows, count(*) - count(activity_name) AS nulls FROM diary
  UNION ALL SELECT 'activity_diary' AS dataset, 'activity_type' AS column_name, count(*) AS rows, count(*) - count(activity_type) AS nulls FROM diary
  UNION ALL SELECT 'activity_diary' AS dataset, 'trainer' AS column_name, count(*) AS rows, count(*) - count(trainer) AS nulls FROM diary
  UNION ALL SELECT 'activity_diary' AS dataset, 'start_date_local' AS column_name, count(*) AS rows, count(*) - count(start_date_local) AS nulls FROM diary
  UNION ALL SELECT 'activity_diary' AS dataset, 'activity_date' AS column_name, count(*) AS rows, count(*) - count(activity_date) AS nulls FROM diary
  UNION ALL SELECT 'activity_diary' AS dataset, 'day_of_week' AS column_name, count(*) AS rows, count(*) - count(day_of_week) AS nulls FROM diary
  UNION ALL SELECT 'activity_diary' AS dataset, 'moving_time_min' AS column_name, count(*) AS rows, count(*) - count(moving_time_min) AS nulls FROM diary
  UNION ALL SELECT 'activity_diary' AS dataset, 'elapsed_time_min' AS column_name, count(*) AS rows, count(*) - count(elapsed_time_min) AS nulls FROM diary
  UNION ALL SELECT 'activity_diary' AS dataset, 'distance_km' AS column_name, count(*) AS rows, count(*) - count(distance_km) AS nulls FROM diary
  UNION ALL SELECT 'activity_diary' AS dataset, 'elevation_gain_m' AS column_name, count(*) AS rows, count(*) - count(elevation_gain_m) AS nulls FROM diary
  UNION ALL SELECT 'activity_diary' AS dataset, 'avg_speed_kph' AS column_name, count(*) AS rows, count(*) - count(avg_speed_kph) AS nulls FROM diary
  UNION ALL SELECT 'activity_diary' AS dataset, 'avg_cadence' AS column_name, count(*) AS rows, count(*) - count(avg_cadence) AS nulls FROM diary
  UNION ALL SELECT 'activity_diary' AS dataset, 'avg_heartrate' AS column_name, count(*) AS rows, count(*) - count(avg_heartrate) AS nulls FROM diary
  UNION ALL SELECT 'activity_diary' AS dataset, 'max_heartrate' AS column_name, count(*) AS rows, count(*) - count(max_heartrate) AS nulls FROM diary
  UNION ALL SELECT 'activity_diary' AS dataset, 'avg_watts' AS column_name, count(*) AS rows, count(*) - count(avg_watts) AS nulls FROM diary
  UNION ALL SELECT 'activity_diary' AS dataset, 'weighted_avg_watts' AS column_name, count(*) AS rows, count(*) - count(weighted_avg_watts) AS nulls FROM diary
  UNION ALL SELECT 'activity_diary' AS dataset, 'ftp_at_activity' AS column_name, count(*) AS rows, count(*) - count(ftp_at_activity) AS nulls FROM diary
  UNION ALL SELECT 'activity_diary' AS dataset, 'intensity' AS column_name, count(*) AS rows, count(*) - count(intensity) AS nulls FROM diary
  UNION ALL SELECT 'activity_diary' AS dataset, 'efficiency_factor' AS column_name, count(*) AS rows, count(*) - count(efficiency_factor) AS nulls FROM diary
  UNION ALL SELECT 'activity_diary' AS dataset, 'decoupling' AS column_name, count(*) AS rows, count(*) - count(decoupling) AS nulls FROM diary
  UNION ALL SELECT 'activity_diary' AS dataset, 'trimp' AS column_name, count(*) AS rows, count(*) - count(trimp) AS nulls FROM diary
  UNION ALL SELECT 'activity_diary' AS dataset, 'training_load' AS column_name, count(*) AS rows, count(*) - count(training_load) AS nulls FROM diary
  UNION ALL SELECT 'activity_diary' AS dataset, 'ctl_intervals' AS column_name, count(*) AS rows, count(*) - count(ctl_intervals) AS nulls FROM diary
  UNION ALL SELECT 'activity_diary' AS dataset, 'atl_intervals' AS column_name, count(*) AS rows, count(*) - count(atl_intervals) AS nulls FROM diary
  UNION ALL SELECT 'activity_diary' AS dataset, 'calories' AS column_name, count(*) AS rows, count(*) - count(calories) AS nulls FROM diary
  UNION ALL SELECT 'activity_diary' AS dataset, 'avg_temp_c' AS column_name, count(*) AS rows, count(*) - count(avg_temp_c) AS nulls FROM diary
  UNION ALL SELECT 'activity_diary' AS dataset, 'min_temp_c' AS column_name, count(*) AS rows, count(*) - count(min_temp_c) AS nulls FROM diary
  UNION ALL SELECT 'activity_diary' AS dataset, 'max_temp_c' AS column_name, count(*) AS rows, count(*) - count(max_temp_c) AS nulls FROM diary
  UNION ALL SELECT 'daily_mart', 'athlete_id', count(*), count(*) - count(athlete_id) FROM daily
  UNION ALL SELECT 'daily_mart', 'calendar_date', count(*), count(*) - count(calendar_date) FROM daily
  UNION ALL SELECT 'daily_mart', 'daily_training_load', count(*), count(*) - count(daily_training_load) FROM daily
  UNION ALL SELECT 'daily_mart', 'ctl', count(*), count(*) - count(ctl) FROM daily
  UNION ALL SELECT 'daily_mart', 'atl', count(*), count(*) - count(atl) FROM daily
  UNION ALL SELECT 'daily_mart', 'tsb', count(*), count(*) - count(tsb) FROM daily
  UNION ALL SELECT 'daily_mart', 'activity_count', count(*), count(*) - count(activity_count) FROM daily
  UNION ALL SELECT 'daily_mart', 'is_active_day', count(*), count(*) - count(is_active_day) FROM daily
  UNION ALL SELECT 'daily_mart', 'total_calories', count(*), count(*) - count(total_calories) FROM daily
  UNION ALL SELECT 'daily_mart', 'total_distance_km', count(*), count(*) - count(total_distance_km) FROM daily
  UNION ALL SELECT 'daily_mart', 'total_moving_time_min', count(*), count(*) - count(total_moving_time_min) FROM daily
  UNION ALL SELECT 'daily_mart', 'avg_heartrate_weighted', count(*), count(*) - count(avg_heartrate_weighted) FROM daily
  UNION ALL SELECT 'daily_mart', 'location_temp_max_c', count(*), count(*) - count(location_temp_max_c) FROM daily
  UNION ALL SELECT 'daily_mart', 'location_temp_min_c', count(*), count(*) - count(location_temp_min_c) FROM daily
  UNION ALL SELECT 'daily_mart', 'precipitation_mm', count(*), count(*) - count(precipitation_mm) FROM daily
  UNION ALL SELECT 'daily_mart', 'wind_speed_max_kmh', count(*), count(*) - count(wind_speed_max_kmh) FROM daily
  UNION ALL SELECT 'daily_mart', 'garmin_avg_temp_c', count(*), count(*) - count(garmin_avg_temp_c) FROM daily
  UNION ALL SELECT 'daily_mart', 'garmin_min_temp_c', count(*), count(*) - count(garmin_min_temp_c) FROM daily
  UNION ALL SELECT 'daily_mart', 'garmin_max_temp_c', count(*), count(*) - count(garmin_max_temp_c) FROM daily
  UNION ALL SELECT 'daily_mart', 'outdoor_activity_count', count(*), count(*) - count(outdoor_activity_count) FROM daily
  UNION ALL SELECT 'daily_mart', 'exercise_calorie_target_min', count(*), count(*) - count(exercise_calorie_target_min) FROM daily
  UNION ALL SELECT 'daily_mart', 'exercise_calorie_target_max', count(*), count(*) - count(exercise_calorie_target_max) FROM daily
  UNION ALL SELECT 'daily_mart', 'exercise_calorie_target_status', count(*), count(*) - count(exercise_calorie_target_status) FROM daily
  UNION ALL SELECT 'daily_mart', 'weight_kg', count(*), count(*) - count(weight_kg) FROM daily
  UNION ALL SELECT 'daily_mart', 'body_fat_pct', count(*), count(*) - count(body_fat_pct) FROM daily
  UNION ALL SELECT 'daily_mart', 'muscle_mass_kg', count(*), count(*) - count(muscle_mass_kg) FROM daily
  UNION ALL SELECT 'daily_mart', 'exercise_minutes_target_min', count(*), count(*) - count(exercise_minutes_target_min) FROM daily
  UNION ALL SELECT 'daily_mart', 'exercise_minutes_target_max', count(*), count(*) - count(exercise_minutes_target_max) FROM daily
  UNION ALL SELECT 'daily_mart', 'exercise_minutes_target_status', count(*), count(*) - count(exercise_minutes_target_status) FROM daily)
SELECT dataset, column_name, rows, nulls, nulls / rows AS null_share FROM counts
