SELECT user_id, event_order AS future_event_order, movie_id, rating_ts, event_time,
       rating AS label, user_embedding, embedding AS movie_embedding
FROM ratings_history_split
JOIN user_vectors_fuse USING (user_id)
JOIN movie_vectors_load USING (movie_id)
WHERE phase = 'future'
