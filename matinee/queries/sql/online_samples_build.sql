SELECT event_id, export_time, w.user_id, movie_id, s.embedding AS user_embedding,
       v.embedding AS movie_embedding, watch_duration_seconds AS label
FROM exported_watches w
JOIN snapshot_asof_match USING (export_time, user_id)
JOIN user_snapshots_load s USING (snapshot_id)
JOIN movie_vectors_load v USING (movie_id)
