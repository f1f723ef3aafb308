WITH named AS (
    SELECT * REPLACE (
        coalesce(nullif(session_id, ''), 'fallback-' || user_id || '-' || auth_event_id)
            AS session_id)
    FROM merged_logs
    WHERE kind IN ('auth:login', 'auth:logout', 'watch:finish')
), applied AS (
    SELECT * FROM named
    WHERE session_id IS NOT NULL
    QUALIFY place >= min(place) FILTER (kind <> 'auth:logout') OVER (PARTITION BY session_id)
)
SELECT session_id,
       coalesce(arg_max(user_id, place) FILTER (kind = 'auth:login'), arg_min(user_id, place))
           AS user_id,
       if(arg_max(kind, place) FILTER (log_name = 'auth') = 'auth:logout', 'closed', 'active')
           AS status,
       arg_min(event_time, place) AS session_start_time,
       if(status = 'closed', arg_max(event_time, place) FILTER (log_name = 'auth'), NULL)
           AS session_end_time,
       arg_max(event_time, place) FILTER (log_name = 'watch') AS last_event_time,
       count(event_id) AS event_count,
       coalesce(sum(watch_duration_seconds), 0) AS total_watch_duration_seconds
FROM applied
GROUP BY session_id
