-- Landed activities with no start, or a local date before 2000-01-01 or after 2027-01-06.
SELECT activity_id, athlete_id, start_date_local,
       CASE WHEN start_date_local IS NULL THEN 'no_start'
            WHEN CAST(start_date_local AS DATE) < DATE '2000-01-01' THEN 'too_old'
            ELSE 'future' END AS reason
FROM activity_landed
WHERE start_date_local IS NULL OR CAST(start_date_local AS DATE) < DATE '2000-01-01'
   OR CAST(start_date_local AS DATE) > DATE '2027-01-06'
