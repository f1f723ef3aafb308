WITH uses AS (
    SELECT movie_id, user_id, true AS is_rating FROM ratings_clean
    UNION ALL
    SELECT movie_id, user_id, false FROM user_events
)
SELECT movie_id,
       CASE WHEN movie_id IN (SELECT movie_id FROM movie_embeddings) THEN 'unusable_vector'
            WHEN movie_id IN (SELECT movie_id FROM movies) THEN 'not_encoded'
            ELSE 'unknown_movie' END AS cause,
       count(*) FILTER (is_rating) AS rating_rows,
       count(*) FILTER (NOT is_rating) AS watch_rows,
       count(DISTINCT user_id) AS affected_users
FROM uses ANTI JOIN movie_vectors_load USING (movie_id)
GROUP BY movie_id
