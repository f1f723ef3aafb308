WITH written AS (
    SELECT * FROM parsed_snapshots
    WHERE embedding IS NOT NULL
    QUALIFY snapshot_id = max(snapshot_id) OVER (PARTITION BY user_id, created_at)
)
SELECT event_id, w.user_id, movie_id, snapshot_id, s.embedding AS user_embedding,
       v.embedding AS movie_embedding, watch_duration_seconds AS label
FROM user_events w
ASOF JOIN written s ON w.user_id = s.user_id AND least(w.event_time, w.created_at) > s.created_at
JOIN movie_vectors_load v USING (movie_id)
