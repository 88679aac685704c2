-- Declared-constraint violations of the landed tables; empty when clean.
WITH v(table_name, rule, column_name, violations) AS (
  SELECT 'activity_landed', 'key_null', 'activity_id', count(*) FILTER (WHERE activity_id IS NULL) FROM activity_landed
  UNION ALL SELECT 'activity_landed', 'required', 'raw_json', count(*) FILTER (WHERE raw_json IS NULL) FROM activity_landed
  UNION ALL SELECT 'activity_landed', 'required', 'pulled_at', count(*) FILTER (WHERE pulled_at IS NULL) FROM activity_landed
  UNION ALL SELECT 'activity_landed', 'key_repeat', 'activity_id', coalesce(sum(n), 0)
            FROM (SELECT count(*) AS n FROM activity_landed GROUP BY activity_id HAVING count(*) > 1)
  UNION ALL SELECT 'weather_landed', 'key_null', 'location_id', count(*) FILTER (WHERE location_id IS NULL) FROM weather_landed
  UNION ALL SELECT 'weather_landed', 'key_null', 'weather_date', count(*) FILTER (WHERE weather_date IS NULL) FROM weather_landed
  UNION ALL SELECT 'weather_landed', 'required', 'raw_json', count(*) FILTER (WHERE raw_json IS NULL) FROM weather_landed
  UNION ALL SELECT 'weather_landed', 'required', 'pulled_at', count(*) FILTER (WHERE pulled_at IS NULL) FROM weather_landed
  UNION ALL SELECT 'weather_landed', 'key_repeat', 'location_id|weather_date', coalesce(sum(n), 0)
            FROM (SELECT count(*) AS n FROM weather_landed GROUP BY location_id, weather_date HAVING count(*) > 1)
  UNION ALL SELECT 'body_log', 'key_null', 'athlete_id', count(*) FILTER (WHERE athlete_id IS NULL) FROM body_log
  UNION ALL SELECT 'body_log', 'key_null', 'log_date', count(*) FILTER (WHERE log_date IS NULL) FROM body_log
  UNION ALL SELECT 'body_log', 'required', 'weight_kg', count(*) FILTER (WHERE weight_kg IS NULL) FROM body_log
  UNION ALL SELECT 'body_log', 'required', 'logged_at', count(*) FILTER (WHERE logged_at IS NULL) FROM body_log
  UNION ALL SELECT 'body_log', 'range', 'weight_kg', count(*) FILTER (WHERE weight_kg < 30 OR weight_kg > 300) FROM body_log
  UNION ALL SELECT 'body_log', 'range', 'body_fat_pct', count(*) FILTER (WHERE body_fat_pct < 1 OR body_fat_pct > 90) FROM body_log
  UNION ALL SELECT 'body_log', 'range', 'muscle_mass_kg', count(*) FILTER (WHERE muscle_mass_kg < 10 OR muscle_mass_kg > 150) FROM body_log
  UNION ALL SELECT 'body_log', 'key_repeat', 'athlete_id|log_date', coalesce(sum(n), 0)
            FROM (SELECT count(*) AS n FROM body_log GROUP BY athlete_id, log_date HAVING count(*) > 1))
SELECT table_name, rule, column_name, CAST(violations AS BIGINT) AS violations FROM v WHERE violations > 0
