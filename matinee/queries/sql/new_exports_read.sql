SELECT event_id, export_time, user_id, movie_id, event_time, watch_duration_seconds
FROM exported_watches
WHERE export_time > TIMESTAMPTZ '2025-04-01 00:00:00+00'
