SELECT to_timestamp(floor(epoch(event_time) / 300) * 300) AS window_start_time,
       window_start_time + INTERVAL 5 MINUTE AS window_end_time,
       count(*) AS total_count,
       count(*) FILTER (watch_duration_seconds < 10) AS abnormal_count
FROM user_events
WHERE event_type = 'finish'
GROUP BY window_start_time
