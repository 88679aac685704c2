-- Accuracy, precision, recall and F1 of each naive active-day forecast over the test period.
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
, p AS (
  SELECT d.athlete_id, d.calendar_date, d.is_active_day AS actual,
         d.calendar_date >= max(d.calendar_date) OVER (PARTITION BY d.athlete_id) - 89 AS in_test,
         false AS clf_majority,
         lag(d.is_active_day) OVER (PARTITION BY d.athlete_id ORDER BY d.calendar_date) AS clf_persistence,
         CASE WHEN count(*) OVER w7 = 7 THEN avg(CAST(d.is_active_day AS DOUBLE)) OVER w7 END AS trailing7_rate,
         avg(CAST(d.is_active_day AS DOUBLE)) OVER (
           PARTITION BY d.athlete_id, isodow(d.calendar_date) ORDER BY d.calendar_date
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS dow_rate
  FROM daily d
  WINDOW w7 AS (PARTITION BY d.athlete_id ORDER BY d.calendar_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)),
preds AS (
  SELECT athlete_id, calendar_date, actual, in_test, clf_majority, clf_persistence, trailing7_rate,
         coalesce(trailing7_rate >= 0.5, false) AS clf_trailing7_rate, dow_rate,
         coalesce(dow_rate >= 0.5, false) AS clf_dow_rate
  FROM p)
, long AS (
  SELECT athlete_id, actual, 'clf_majority' AS baseline, clf_majority AS pred FROM preds WHERE in_test
  UNION ALL SELECT athlete_id, actual, 'clf_persistence', clf_persistence FROM preds WHERE in_test
  UNION ALL SELECT athlete_id, actual, 'clf_trailing7_rate', clf_trailing7_rate FROM preds WHERE in_test
  UNION ALL SELECT athlete_id, actual, 'clf_dow_rate', clf_dow_rate FROM preds WHERE in_test),
c AS (
  SELECT athlete_id, baseline, count(pred) AS n,
         count(*) FILTER (WHERE actual AND pred) AS tp, count(*) FILTER (WHERE NOT actual AND NOT pred) AS tn,
         count(*) FILTER (WHERE NOT actual AND pred) AS fp, count(*) FILTER (WHERE actual AND NOT pred) AS fn
  FROM long GROUP BY ALL),
s AS (
  SELECT *, CASE WHEN n > 0 THEN (tp + tn) / n END AS accuracy,
         CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
         CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall
  FROM c)
SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END AS f1 FROM s
