WITH creations AS (
    SELECT coalesce(nullif(session_id, ''), 'fallback-' || user_id || '-' || auth_event_id)
               AS session_id,
           min(place) AS creation_place, arg_min(created_at, place) AS creation_time
    FROM merged_logs
    WHERE kind IN ('auth:login', 'watch:finish')
    GROUP BY 1
), broken AS (
    SELECT log_name, log_event_id, 'event_type' AS rule_name
    FROM merged_logs
    WHERE kind NOT IN ('auth:login', 'auth:logout', 'watch:finish')
    UNION ALL BY NAME
    SELECT log_name, log_event_id, 'watch_duration_seconds' AS rule_name
    FROM merged_logs
    WHERE watch_duration_seconds < 0
    UNION ALL BY NAME
    SELECT log_name, log_event_id, 'unique_event' AS rule_name,
           first(log_event_id) OVER alike AS first_event_id
    FROM merged_logs
    WINDOW alike AS (
        PARTITION BY kind, user_id, session_id, event_time, metadata_json, movie_id,
                     watch_duration_seconds
        ORDER BY place)
    QUALIFY row_number() OVER alike > 1
    UNION ALL BY NAME
    SELECT log_name, log_event_id, 'known_session' AS rule_name, creation_time AS withdrawn_at
    FROM merged_logs LEFT JOIN creations USING (session_id)
    WHERE session_id IS NOT NULL AND coalesce(creation_place > place, true)
)
SELECT log_name, log_event_id, rule_name, if(withdrawn_at IS NULL, 'open', 'withdrawn') AS status,
       first_event_id, withdrawn_at
FROM broken
