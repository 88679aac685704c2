-- Per athlete: cycling days, those with an outdoor ride, and their share.
WITH c AS (
  SELECT athlete_id, CAST(start_date_local AS DATE) AS day, bool_or(activity_type = 'Ride') AS went_outside
  FROM activity_landed
  WHERE athlete_id IS NOT NULL AND start_date_local IS NOT NULL
    AND CAST(start_date_local AS DATE) >= DATE '2000-01-01' AND activity_type IN ('Ride', 'VirtualRide')
  GROUP BY ALL)
SELECT athlete_id, count(*) AS cycling_days, count(*) FILTER (WHERE went_outside) AS outdoor_days,
       count(*) FILTER (WHERE went_outside) / count(*) AS outdoor_share
FROM c GROUP BY athlete_id
