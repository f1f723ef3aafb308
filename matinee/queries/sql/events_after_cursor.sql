SELECT event_id, row_number() OVER (ORDER BY event_id) AS read_position, user_id, movie_id,
       event_time, watch_duration_seconds, count(*) OVER (PARTITION BY user_id) AS user_new_events
FROM user_events
WHERE event_id > (SELECT coalesce(max(upto_event_id), 0) FROM user_snapshots)
