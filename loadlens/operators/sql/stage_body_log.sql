-- The body log's five analysis columns.
SELECT athlete_id, log_date, weight_kg, body_fat_pct, muscle_mass_kg FROM body_log
