-- Provider CTL/ATL of the latest activity on each athlete's first counted date.
WITH counted AS (
  SELECT *, CAST(start_date_local AS DATE) AS d FROM activity_landed
  WHERE athlete_id IS NOT NULL AND start_date_local IS NOT NULL
    AND CAST(start_date_local AS DATE) >= DATE '2000-01-01'),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY athlete_id ORDER BY d, start_date_local DESC, activity_id DESC) AS rn
  FROM counted)
SELECT athlete_id, d AS seed_date, activity_id AS seed_activity_id, ctl AS seed_ctl, atl AS seed_atl
FROM ranked WHERE rn = 1
