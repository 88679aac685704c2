-- Groups of one athlete's activities that overlap in time.
WITH spans AS (
    SELECT athlete_id, start_date_utc AS s, start_date_utc + to_seconds(elapsed_time_secs) AS e, elapsed_time_secs AS secs,
           source, nullif(training_load, 0) AS load
    FROM activity_landed
    WHERE athlete_id IS NOT NULL AND start_date_utc IS NOT NULL AND elapsed_time_secs > 0
), starts AS (  -- instants at which a group opens: no earlier recording still runs
    SELECT DISTINCT athlete_id, s FROM spans a
    WHERE NOT EXISTS (SELECT 1 FROM spans b WHERE b.athlete_id = a.athlete_id AND b.s < a.s AND b.e > a.s)
), placed AS (
    SELECT spans.*, starts.s AS group_start
    FROM spans ASOF JOIN starts ON spans.athlete_id = starts.athlete_id AND spans.s >= starts.s
)
SELECT athlete_id, group_start, max(e) AS group_end, count(*) AS activities, sum(secs)::BIGINT AS recorded_secs,
       epoch(max(e)) - epoch(group_start) AS covered_secs, count(DISTINCT source) AS sources, sum(load) AS total_training_load
FROM placed GROUP BY athlete_id, group_start HAVING count(*) > 1
