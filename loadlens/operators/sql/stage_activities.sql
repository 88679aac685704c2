-- Landed activities in analysis units; zero reads as missing for five provider fields.
SELECT activity_id, athlete_id, name AS activity_name, activity_type, source, trainer,
       start_date_local, start_date_utc,
       CAST(moving_time_secs AS DOUBLE) / 60 AS moving_time_min,
       CAST(elapsed_time_secs AS DOUBLE) / 60 AS elapsed_time_min,
       NULLIF(training_load, 0) AS training_load, ctl AS ctl_intervals, atl AS atl_intervals,
       trimp, avg_heartrate, max_heartrate, efficiency_factor, decoupling, intensity, avg_watts,
       NULLIF(weighted_avg_watts, 0) AS weighted_avg_watts, ftp_at_activity,
       distance_m / 1000 AS distance_km, elevation_gain_m,
       NULLIF(avg_speed_mps, 0) * 3.6 AS avg_speed_kph,
       NULLIF(avg_cadence, 0) AS avg_cadence, NULLIF(calories, 0) AS calories,
       avg_temp_c, min_temp_c, max_temp_c, pulled_at
FROM activity_landed
