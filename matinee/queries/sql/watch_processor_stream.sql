SELECT session_id, count(*) AS event_count,
       sum(watch_duration_seconds) AS total_watch_duration_seconds,
       max(event_id) AS last_event_id, arg_max(event_time, event_id) AS last_event_time
FROM user_events
WHERE event_type = 'finish' AND session_id <> ''
GROUP BY session_id
