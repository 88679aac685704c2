-- Breaks of at least 14 days between consecutive active dates.
WITH d AS (
  SELECT DISTINCT athlete_id, CAST(start_date_local AS DATE) AS day FROM activity_landed
  WHERE athlete_id IS NOT NULL AND start_date_local IS NOT NULL
    AND CAST(start_date_local AS DATE) >= DATE '2000-01-01'),
p AS (SELECT athlete_id, day, lag(day) OVER (PARTITION BY athlete_id ORDER BY day) AS prev FROM d)
SELECT athlete_id, CAST(prev + 1 AS DATE) AS gap_start, CAST(day - 1 AS DATE) AS gap_end,
       CAST(day - prev - 1 AS INTEGER) AS gap_days
FROM p WHERE prev IS NOT NULL AND day - prev - 1 >= 14
