-- Age in hours, at 2027-01-06 00:00 UTC, of each source's newest load; body-log times are wall clock read as UTC.
SELECT 'activities' AS source, max(pulled_at) AS newest_load,
       (epoch_us(TIMESTAMPTZ '2027-01-06 00:00:00+00') - epoch_us(max(pulled_at))) / 3.6e9 AS age_hours
FROM activity_landed
UNION ALL
SELECT 'weather', max(pulled_at), (epoch_us(TIMESTAMPTZ '2027-01-06 00:00:00+00') - epoch_us(max(pulled_at))) / 3.6e9
FROM weather_landed
UNION ALL
SELECT 'body_log', max(timezone('UTC', logged_at)),
       (epoch_us(TIMESTAMPTZ '2027-01-06 00:00:00+00') - epoch_us(max(timezone('UTC', logged_at)))) / 3.6e9
FROM body_log
