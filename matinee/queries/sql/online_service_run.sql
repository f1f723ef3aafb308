SELECT state_table, row_count, coalesce(total, 0)::BIGINT AS check_total
FROM (
    SELECT 'users' AS state_table, count(*) AS row_count, sum(login_count) AS total
    FROM user_state_rebuild
    UNION ALL SELECT 'sessions', count(*), sum(event_count) FROM session_state_stream
    UNION ALL SELECT 'window_stats', count(*), sum(abnormal_count) FROM watch_window_stats_stream
    UNION ALL SELECT 'popular_movies', count(*), sum(event_count) FROM popular_movies_stream
    UNION ALL SELECT 'user_vectors', count(*), sum(source_event_count) FROM online_user_vectors
    UNION ALL SELECT 'exported_events', count(*), count(event_id) FROM merged_logs
)
