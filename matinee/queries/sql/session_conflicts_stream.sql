SELECT log_name, log_event_id, session_id, user_id,
       first(user_id) OVER (PARTITION BY session_id ORDER BY place) AS owner_user_id, event_time
FROM merged_logs
WHERE (kind = 'auth:login' OR log_name = 'watch') AND session_id <> ''
QUALIFY user_id <> owner_user_id
