-- Per athlete and metric, Pearson test of the metric against days since the first after-break activity (n >= 3).
-- Two-sided p-values come from the regularised incomplete beta function, evaluated with Lentz's continued
-- fraction in a recursive CTE.
WITH RECURSIVE d AS (
  SELECT athlete_id, CAST(start_date_local AS DATE) AS day, efficiency_factor, decoupling,
         NULLIF(weighted_avg_watts, 0) AS weighted_avg_watts
  FROM activity_landed WHERE athlete_id IS NOT NULL),
s AS (
  SELECT *, CASE WHEN day BETWEEN DATE '2025-09-01' AND DATE '2025-12-31' THEN 'pre'
                 WHEN day >= DATE '2026-03-01' THEN 'post' END AS segment FROM d),
l AS (
  SELECT athlete_id, day, segment, 'efficiency_factor' AS metric, efficiency_factor AS v FROM s WHERE segment IS NOT NULL
  UNION ALL SELECT athlete_id, day, segment, 'decoupling', decoupling FROM s WHERE segment IS NOT NULL
  UNION ALL SELECT athlete_id, day, segment, 'weighted_avg_watts', weighted_avg_watts FROM s WHERE segment IS NOT NULL),
post AS (SELECT * FROM l WHERE segment = 'post'),
start_ AS (SELECT athlete_id, min(day) AS d0 FROM post GROUP BY athlete_id),
pts AS (SELECT p.athlete_id, p.metric, CAST(p.day - st.d0 AS DOUBLE) AS days_since_start, p.v
        FROM post p JOIN start_ st ON st.athlete_id = p.athlete_id),
m AS (
  SELECT athlete_id, metric, CAST(regr_count(v, days_since_start) AS BIGINT) AS n, regr_sxy(v, days_since_start) AS sxy, regr_sxx(v, days_since_start) AS sxx,
         regr_syy(v, days_since_start) AS syy
  FROM pts WHERE days_since_start IS NOT NULL AND v IS NOT NULL  GROUP BY athlete_id, metric),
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
SELECT rr.athlete_id, rr.metric, rr.n, rr.r, CASE WHEN rr.r IS NULL THEN NULL WHEN abs(rr.r) >= 1 THEN 0.0 ELSE o.p END AS p
FROM rr LEFT JOIN tp_out o ON o.rid = rr.rid WHERE rr.n >= 3
