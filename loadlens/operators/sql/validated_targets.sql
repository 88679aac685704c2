-- Band count per required metric and period; bounds only when exactly one band exists.
WITH req(metric, period) AS (
  VALUES ('exercise_calories', 'day'), ('exercise_calories', 'week'), ('exercise_calories', 'month'),
         ('exercise_minutes', 'day'), ('exercise_minutes', 'week'), ('exercise_minutes', 'month')),
c AS (SELECT metric, period, count(*) AS n, min(target_min) AS lo, min(target_max) AS hi
      FROM targets GROUP BY metric, period)
SELECT r.metric, r.period, CAST(coalesce(c.n, 0) AS BIGINT) AS band_count,
       CAST(CASE WHEN c.n = 1 THEN c.lo END AS INTEGER) AS target_min,
       CAST(CASE WHEN c.n = 1 THEN c.hi END AS INTEGER) AS target_max,
       coalesce(c.n, 0) = 1 AS ok
FROM req r LEFT JOIN c ON c.metric = r.metric AND c.period = r.period
