-- Per location: its athletes' first counted activity date up to 2027-01-06.
WITH f AS (
  SELECT h.location_id, min(CAST(a.start_date_local AS DATE)) AS first_date
  FROM activity_landed a JOIN athletes h ON h.athlete_id = a.athlete_id
  WHERE a.athlete_id IS NOT NULL AND a.start_date_local IS NOT NULL AND h.location_id IS NOT NULL
    AND CAST(a.start_date_local AS DATE) >= DATE '2000-01-01'
  GROUP BY h.location_id)
SELECT location_id, first_date, DATE '2027-01-06' AS last_date,
       CAST(greatest(DATE '2027-01-06' - first_date + 1, 0) AS INTEGER) AS days
FROM f
