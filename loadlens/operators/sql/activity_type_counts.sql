-- Activities per athlete and exact type, with the share of the athlete's typed activities.
WITH g AS (
  SELECT athlete_id, activity_type, count(*) AS activities FROM activity_landed
  WHERE athlete_id IS NOT NULL AND activity_type IS NOT NULL GROUP BY athlete_id, activity_type)
SELECT athlete_id, activity_type, activities,
       activities / sum(activities) OVER (PARTITION BY athlete_id) AS share
FROM g
