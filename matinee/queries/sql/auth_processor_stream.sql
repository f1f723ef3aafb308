WITH sessions AS (
    SELECT arg_max(user_id, auth_event_id) FILTER (event_type = 'login') AS holder,
           arg_max(event_type, auth_event_id) = 'login' AS is_active
    FROM auth_events
    WHERE event_type IN ('login', 'logout')
    GROUP BY coalesce(nullif(session_id, ''), 'fallback-' || user_id || '-' || auth_event_id)
)
SELECT user_id,
       count(*) FILTER (event_type = 'login') AS login_count,
       arg_max(event_time, auth_event_id) FILTER (event_type = 'login') AS last_login_at,
       arg_max(event_time, auth_event_id) FILTER (event_type IN ('login', 'logout'))
           AS last_seen_at,
       (SELECT count(*) FROM sessions WHERE holder = user_id AND is_active) AS active_sessions,
       (SELECT count(*) FROM sessions WHERE holder = user_id AND NOT is_active) AS closed_sessions
FROM auth_events
GROUP BY user_id
