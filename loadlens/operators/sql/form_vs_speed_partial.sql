-- Per athlete, raw and elevation-controlled (partial) correlation of speed with TSB, with p-values.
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
FROM steps r JOIN lists l ON l.athlete_id = r.athlete_id),
form AS (
  SELECT a.activity_id, a.athlete_id, a.efficiency_factor, NULLIF(a.avg_speed_mps, 0) * 3.6 AS avg_speed_kph,
         a.elevation_gain_m, s.tsb
  FROM activity_landed a JOIN series s ON s.athlete_id = a.athlete_id AND s.calendar_date = CAST(a.start_date_local AS DATE)),
rows_ AS (SELECT * FROM form WHERE avg_speed_kph IS NOT NULL AND elevation_gain_m IS NOT NULL AND tsb IS NOT NULL),
m AS (
  SELECT athlete_id, count(*) AS n,
         regr_sxy(avg_speed_kph, tsb) AS c_sy, regr_sxy(avg_speed_kph, elevation_gain_m) AS c_se,
         regr_sxy(tsb, elevation_gain_m) AS c_ye, regr_sxx(avg_speed_kph, tsb) AS v_y,
         regr_syy(avg_speed_kph, tsb) AS v_s, regr_sxx(avg_speed_kph, elevation_gain_m) AS v_e
  FROM rows_ GROUP BY athlete_id),
c AS (
  SELECT row_number() OVER () AS rid, athlete_id, n,
         CASE WHEN n >= 3 AND v_s > 0 AND v_y > 0 THEN c_sy / sqrt(v_s * v_y) END AS r_sy,
         CASE WHEN n >= 3 AND v_s > 0 AND v_e > 0 THEN c_se / sqrt(v_s * v_e) END AS r_se,
         CASE WHEN n >= 3 AND v_y > 0 AND v_e > 0 THEN c_ye / sqrt(v_y * v_e) END AS r_ye
  FROM m),
pc AS (
  SELECT *, CASE WHEN n >= 4 AND (1 - r_se * r_se) * (1 - r_ye * r_ye) > 0
                 THEN (r_sy - r_se * r_ye) / sqrt((1 - r_se * r_se) * (1 - r_ye * r_ye)) END AS r_partial
  FROM c),
src AS (
  SELECT 2 * rid AS rid, r_sy * sqrt((n - 2) / (1 - r_sy * r_sy)) AS t, CAST(n - 2 AS DOUBLE) AS df
  FROM pc WHERE abs(r_sy) < 1
  UNION ALL
  SELECT 2 * rid + 1, r_partial * sqrt(n - 3) / sqrt(1 - r_partial * r_partial), CAST(n - 3 AS DOUBLE)
  FROM pc WHERE abs(r_partial) < 1),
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
SELECT pc.athlete_id, pc.n, pc.r_sy AS r_raw, o1.p AS p_raw, pc.r_partial, o2.p AS p_partial,
       CASE WHEN pc.n >= 4 THEN pc.n - 3 END AS df_partial
FROM pc LEFT JOIN tp_out o1 ON o1.rid = 2 * pc.rid LEFT JOIN tp_out o2 ON o2.rid = 2 * pc.rid + 1
