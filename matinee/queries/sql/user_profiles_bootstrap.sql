WITH weighted AS (
    SELECT user_id, rating, embedding,
           greatest(rating - 3.5, 0) * time_weight AS weight,
           event_order > max(event_order) OVER (PARTITION BY user_id) - 10 AS is_recent
    FROM history_event_features LEFT JOIN movie_vectors_load USING (movie_id)
), components AS (
    SELECT user_id, i,
           if(sum(weight) > 1e-8, sum(weight * x) / sum(weight), NULL) AS long_term,
           if(sum(weight) FILTER (is_recent) > 1e-8,
              sum(weight * x) FILTER (is_recent) / sum(weight) FILTER (is_recent),
              NULL) AS short_term
    FROM (SELECT *, unnest(embedding) AS x, generate_subscripts(embedding, 1) AS i FROM weighted)
    GROUP BY user_id, i
), means AS (
    SELECT user_id,
           list(long_term ORDER BY i) FILTER (long_term IS NOT NULL) AS long_term_embedding,
           list(short_term ORDER BY i) FILTER (short_term IS NOT NULL) AS short_term_embedding
    FROM components
    GROUP BY user_id
), counts AS (
    SELECT user_id,
           (SELECT max(len(embedding)) FROM movie_vectors_load)::INTEGER AS embedding_dim,
           count(embedding) FILTER (weight > 0) AS num_embedded,
           count(*) - count(embedding) AS num_missing,
           avg(rating) AS rating_bias,
           count(*)::DOUBLE AS activity_level
    FROM weighted
    GROUP BY user_id
)
SELECT user_id, long_term_embedding, short_term_embedding, counts.* EXCLUDE (user_id)
FROM counts LEFT JOIN means USING (user_id)
