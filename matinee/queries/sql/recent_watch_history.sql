SELECT user_id,
       (row_number() OVER (PARTITION BY user_id ORDER BY event_time DESC, event_id DESC))::INTEGER
           AS recency_rank,
       event_id, movie_id, event_time, watch_duration_seconds
FROM user_events
WHERE event_time >= TIMESTAMPTZ '2025-03-16 00:00:00+00'
QUALIFY recency_rank <= 200
