SELECT user_id, 'active' AS status,
       count(*) FILTER (kind = 'auth:login') AS login_count,
       count(*) FILTER (log_name = 'watch') AS watch_count,
       arg_min(event_time, place) AS first_seen_at,
       arg_max(event_time, place) FILTER (kind = 'auth:login') AS last_login_at,
       arg_max(event_time, place) AS last_seen_at
FROM merged_logs
GROUP BY user_id
