WITH exported AS (
    SELECT export_time, auth_event_id
    FROM auth_events ASOF JOIN export_times ON created_at <= export_time
    UNION ALL BY NAME
    SELECT export_time, event_id FROM exported_watches
)
SELECT export_time, count(auth_event_id) AS auth_rows, count(event_id) AS watch_rows,
       max(auth_event_id) AS last_auth_event_id, max(event_id) AS last_event_id
FROM exported
GROUP BY export_time
