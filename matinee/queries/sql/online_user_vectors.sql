WITH components AS (
    SELECT user_id, i, sum(weight * x) / sum(weight) AS mean
    FROM (SELECT user_id, greatest(watch_duration_seconds, 30) AS weight,
                 unnest(embedding) AS x, generate_subscripts(embedding, 1) AS i
          FROM recent_watch_history JOIN movie_vectors_load USING (movie_id))
    GROUP BY user_id, i
)
SELECT *
FROM (SELECT user_id, list(mean ORDER BY i) AS embedding FROM components GROUP BY user_id)
JOIN (SELECT user_id, count(*)::INTEGER AS source_event_count, max(event_id) AS source_event_max_id
      FROM recent_watch_history
      GROUP BY user_id) USING (user_id)
