WITH timed AS (
    SELECT *, date_trunc('minute', created_at) + INTERVAL 1 MINUTE AS known_at FROM user_events
), histories AS (
    SELECT user_id, refresh_time, event_id, movie_id, watch_duration_seconds
    FROM (SELECT DISTINCT user_id, known_at AS refresh_time FROM timed) JOIN timed USING (user_id)
    WHERE known_at <= refresh_time AND event_time >= refresh_time - INTERVAL 720 HOUR
    QUALIFY row_number() OVER (PARTITION BY user_id, refresh_time
                               ORDER BY event_time DESC, event_id DESC) <= 200
), components AS (
    SELECT user_id, refresh_time, i, sum(weight * x) / sum(weight) AS mean
    FROM (SELECT user_id, refresh_time, greatest(watch_duration_seconds, 30) AS weight,
                 unnest(embedding) AS x, generate_subscripts(embedding, 1) AS i
          FROM histories JOIN movie_vectors_load USING (movie_id))
    GROUP BY ALL
)
SELECT user_id, refresh_time,
       lag(refresh_time) OVER (PARTITION BY user_id ORDER BY refresh_time) AS previous_refresh_time,
       embedding, source_event_count, source_event_max_id
FROM (SELECT user_id, refresh_time, list(mean ORDER BY i) AS embedding FROM components GROUP BY ALL)
JOIN (SELECT user_id, refresh_time, count(*)::INTEGER AS source_event_count,
             max(event_id) AS source_event_max_id
      FROM histories
      GROUP BY ALL) USING (user_id, refresh_time)
