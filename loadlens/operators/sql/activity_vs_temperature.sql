-- Per athlete and day temperature, point-biserial (Pearson) test of the active flag against the temperature.
-- Two-sided p-values come from the regularised incomplete beta function, evaluated with Lentz's continued
-- fraction in a recursive CTE.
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
temps AS (
  SELECT athlete_id, 'location_temp_max_c' AS temperature, CAST(is_active_day AS INTEGER) AS active,
         location_temp_max_c AS temp FROM daily
  UNION ALL
  SELECT athlete_id, 'location_temp_min_c', CAST(is_active_day AS INTEGER), location_temp_min_c FROM daily),
m AS (
  SELECT athlete_id, temperature, CAST(regr_count(temp, active) AS BIGINT) AS n, regr_sxy(temp, active) AS sxy, regr_sxx(temp, active) AS sxx,
         regr_syy(temp, active) AS syy
  FROM temps WHERE active IS NOT NULL AND temp IS NOT NULL  GROUP BY athlete_id, temperature),
rr AS (
  SELECT row_number() OVER () AS rid, *,
         CASE WHEN n >= 3 AND sxx > 0 AND syy > 0 THEN greatest(least(sxy / sqrt(sxx * syy), 1.0), -1.0) END AS r
  FROM m),
src AS (SELECT rid, r * sqrt((n - 2) / (1 - r * r)) AS t, CAST(n - 2 AS DOUBLE) AS df FROM rr WHERE abs(r) < 1),
tp_in AS (
  SELECT rid, t, df, df / (df + t * t) AS x, df / 2 AS a, CAST(0.5 AS DOUBLE) AS b FROM src WHERE t IS NOT NULL AND df > 0),
tp_par AS (
  SELECT rid, x, a, b,
         x >= (a + 1) / (a + b + 2) AS flip,
         CASE WHEN x >= (a + 1) / (a + b + 2) THEN b ELSE a END AS pa,
         CASE WHEN x >= (a + 1) / (a + b + 2) THEN a ELSE b END AS pb,
         CASE WHEN x >= (a + 1) / (a + b + 2) THEN 1 - x ELSE x END AS px
  FROM tp_in WHERE x < 1),
tp_cf(rid, m, c, d, h) AS (
  SELECT rid, 0, CAST(1 AS DOUBLE), 1 / (CASE WHEN abs(1 - (pa + pb) * px / (pa + 1)) < 1e-300 THEN 1e-300 ELSE 1 - (pa + pb) * px / (pa + 1) END), 1 / (CASE WHEN abs(1 - (pa + pb) * px / (pa + 1)) < 1e-300 THEN 1e-300 ELSE 1 - (pa + pb) * px / (pa + 1) END)
  FROM tp_par
  UNION ALL
  SELECT rid, m, c2, d2, h1 * d2 * c2 FROM (
    SELECT rid, m, h1, 1 / (CASE WHEN abs(1 + a2 * d1) < 1e-300 THEN 1e-300 ELSE 1 + a2 * d1 END) AS d2, CASE WHEN abs(1 + a2 / c1) < 1e-300 THEN 1e-300 ELSE 1 + a2 / c1 END AS c2 FROM (
      SELECT rid, m, 1 / (CASE WHEN abs(1 + a1 * d) < 1e-300 THEN 1e-300 ELSE 1 + a1 * d END) AS d1, CASE WHEN abs(1 + a1 / c) < 1e-300 THEN 1e-300 ELSE 1 + a1 / c END AS c1,
             h * (1 / (CASE WHEN abs(1 + a1 * d) < 1e-300 THEN 1e-300 ELSE 1 + a1 * d END)) * (CASE WHEN abs(1 + a1 / c) < 1e-300 THEN 1e-300 ELSE 1 + a1 / c END) AS h1, a2 FROM (
        SELECT r.rid, r.m + 1 AS m, r.c, r.d, r.h,
               (r.m + 1) * (q.pb - (r.m + 1)) * q.px / ((q.pa - 1 + 2 * (r.m + 1)) * (q.pa + 2 * (r.m + 1))) AS a1,
               -(q.pa + (r.m + 1)) * (q.pa + q.pb + (r.m + 1)) * q.px
                 / ((q.pa + 2 * (r.m + 1)) * (q.pa + 1 + 2 * (r.m + 1))) AS a2
        FROM tp_cf r JOIN tp_par q ON q.rid = r.rid WHERE r.m < 300)))),
tp_out AS (
  SELECT i.rid,
         CASE WHEN i.x >= 1 THEN CAST(1 AS DOUBLE)
              WHEN q.flip THEN 1 - exp(lgamma(q.a + q.b) - lgamma(q.a) - lgamma(q.b) + q.a * ln(q.x)
                                       + q.b * ln(1 - q.x)) * f.h / q.pa
              ELSE exp(lgamma(q.a + q.b) - lgamma(q.a) - lgamma(q.b) + q.a * ln(q.x) + q.b * ln(1 - q.x)) * f.h / q.pa
         END AS p
  FROM tp_in i LEFT JOIN tp_par q ON q.rid = i.rid LEFT JOIN tp_cf f ON f.rid = i.rid AND f.m = 300)
SELECT rr.athlete_id, rr.temperature, rr.n, rr.r, CASE WHEN rr.r IS NULL THEN NULL WHEN abs(rr.r) >= 1 THEN 0.0 ELSE o.p END AS p
FROM rr LEFT JOIN tp_out o ON o.rid = rr.rid
