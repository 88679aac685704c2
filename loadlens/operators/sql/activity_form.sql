-- Each activity with its day's TSB, CTL and ATL from the stepped load series (inner match on athlete and date).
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
  SELECT a.activity_id, a.athlete_id, CAST(a.start_date_local AS DATE) AS activity_date, a.activity_type,
         a.efficiency_factor, NULLIF(a.avg_speed_mps, 0) * 3.6 AS avg_speed_kph, a.elevation_gain_m,
         a.distance_m / 1000 AS distance_km, a.avg_watts, NULLIF(a.training_load, 0) AS training_load,
         s.tsb, s.ctl, s.atl
  FROM activity_landed a JOIN series s ON s.athlete_id = a.athlete_id AND s.calendar_date = CAST(a.start_date_local AS DATE))
SELECT * FROM form
