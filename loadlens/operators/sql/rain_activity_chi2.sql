-- Per athlete, Yates-corrected chi-square test of rain days (missing precipitation is dry) against active days;
-- a table with an empty row or column gives chi2 0, p 1 and dof 0.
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
cells AS (
  SELECT athlete_id,
         CAST(count(*) FILTER (WHERE NOT coalesce(precipitation_mm > 0, false) AND NOT is_active_day) AS DOUBLE) AS dry_rest,
         CAST(count(*) FILTER (WHERE NOT coalesce(precipitation_mm > 0, false) AND is_active_day) AS DOUBLE) AS dry_active,
         CAST(count(*) FILTER (WHERE coalesce(precipitation_mm > 0, false) AND NOT is_active_day) AS DOUBLE) AS rain_rest,
         CAST(count(*) FILTER (WHERE coalesce(precipitation_mm > 0, false) AND is_active_day) AS DOUBLE) AS rain_active
  FROM daily GROUP BY athlete_id),
margins AS (
  SELECT *, dry_rest + dry_active + rain_rest + rain_active AS n, dry_rest + dry_active AS dry, rain_rest + rain_active AS rain,
         dry_rest + rain_rest AS rest, dry_active + rain_active AS act
  FROM cells),
ex AS (
  SELECT *, CASE WHEN dry > 0 AND rest > 0 THEN dry * rest / n END AS e_dr,
            CASE WHEN dry > 0 AND act > 0 THEN dry * act / n END AS e_da,
            CASE WHEN rain > 0 AND rest > 0 THEN rain * rest / n END AS e_rr,
            CASE WHEN rain > 0 AND act > 0 THEN rain * act / n END AS e_ra,
            dry > 0 AND rain > 0 AND rest > 0 AND act > 0 AS full_
  FROM margins),
st AS (
  SELECT row_number() OVER () AS rid, *,
         CASE WHEN full_ THEN pow(greatest(abs(dry_rest - e_dr) - 0.5, 0), 2) / e_dr
                            + pow(greatest(abs(dry_active - e_da) - 0.5, 0), 2) / e_da
                            + pow(greatest(abs(rain_rest - e_rr) - 0.5, 0), 2) / e_rr
                            + pow(greatest(abs(rain_active - e_ra) - 0.5, 0), 2) / e_ra
              ELSE CAST(0 AS DOUBLE) END AS chi2
  FROM ex),
-- Upper tail Q(1/2, chi2/2): series for x < a + 1, Lentz's continued fraction otherwise.
gin AS (SELECT rid, CAST(0.5 AS DOUBLE) AS a, chi2 / 2 AS x FROM st WHERE full_ AND chi2 > 0),
gs(rid, k, ap, del, total, b, c, d, h) AS (
  SELECT rid, 0, a, 1 / a, 1 / a, x + 1 - a, CAST(1e300 AS DOUBLE), 1 / (CASE WHEN abs(x + 1 - a) < 1e-300 THEN 1e-300 ELSE x + 1 - a END), 1 / (CASE WHEN abs(x + 1 - a) < 1e-300 THEN 1e-300 ELSE x + 1 - a END)
  FROM gin
  UNION ALL
  SELECT rid, k, ap, del, total, b, c2, d2, h * d2 * c2 FROM (
    SELECT r.rid, r.k + 1 AS k, r.ap + 1 AS ap, r.del * q.x / (r.ap + 1) AS del,
           r.total + r.del * q.x / (r.ap + 1) AS total, r.b + 2 AS b, r.h,
           1 / (CASE WHEN abs(-(r.k + 1) * ((r.k + 1) - q.a) * r.d + r.b + 2) < 1e-300 THEN 1e-300 ELSE -(r.k + 1) * ((r.k + 1) - q.a) * r.d + r.b + 2 END) AS d2,
           CASE WHEN abs(r.b + 2 + (-(r.k + 1) * ((r.k + 1) - q.a)) / r.c) < 1e-300 THEN 1e-300 ELSE r.b + 2 + (-(r.k + 1) * ((r.k + 1) - q.a)) / r.c END AS c2
    FROM gs r JOIN gin q ON q.rid = r.rid WHERE r.k < 300)),
gq AS (
  SELECT q.rid,
         CASE WHEN q.x < q.a + 1 THEN 1 - s.total * exp(-q.x + q.a * ln(q.x) - lgamma(q.a))
              ELSE exp(-q.x + q.a * ln(q.x) - lgamma(q.a)) * s.h END AS p
  FROM gin q JOIN gs s ON s.rid = q.rid AND s.k = 300)
SELECT st.athlete_id, st.chi2, CASE WHEN st.full_ THEN coalesce(gq.p, CAST(1 AS DOUBLE)) ELSE CAST(1 AS DOUBLE) END AS p,
       CAST(CASE WHEN st.full_ THEN 1 ELSE 0 END AS INTEGER) AS dof,
       st.e_dr AS expected_dry_rest, st.e_da AS expected_dry_active, st.e_rr AS expected_rain_rest,
       st.e_ra AS expected_rain_active
FROM st LEFT JOIN gq ON gq.rid = st.rid
