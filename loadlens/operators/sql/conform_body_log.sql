-- Legacy rows renamed to the current layout; the current log wins a shared key.
SELECT athlete_id, log_date, weight_kg, body_fat_pct, muscle_mass_kg, logged_at FROM body_log
UNION ALL
SELECT l.athlete_id, l.log_date, l.weight_kg, l.body_fat_pct, CAST(l.muscle_mass_pct AS DECIMAL(5, 2)), l.logged_at
FROM body_log_legacy l
WHERE NOT EXISTS (SELECT 1 FROM body_log b WHERE b.athlete_id = l.athlete_id AND b.log_date = l.log_date)
