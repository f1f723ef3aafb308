WITH purged AS (
    SELECT user_id FROM user_state_rebuild WHERE last_seen_at < TIMESTAMPTZ '2025-03-16 00:00:00+00'
), stored(table_name, row_key, user_id, session_id) AS (
    SELECT 'users', user_id::VARCHAR, user_id, NULL FROM user_state_rebuild
    UNION ALL SELECT 'sessions', session_id, user_id, NULL FROM session_state_stream
    UNION ALL SELECT 'auth_events', auth_event_id::VARCHAR, user_id, session_id FROM auth_events
    UNION ALL SELECT 'user_events', event_id::VARCHAR, user_id, session_id FROM user_events
    UNION ALL SELECT 'user_snapshots', snapshot_id::VARCHAR, user_id, NULL FROM user_snapshots
)
SELECT table_name, row_key, user_id,
       CASE WHEN user_id IN (FROM purged) THEN 'deleted'
            WHEN session_id IN (
                SELECT session_id FROM session_state_stream SEMI JOIN purged USING (user_id))
            THEN 'detached' END AS action
FROM stored
WHERE action IS NOT NULL
