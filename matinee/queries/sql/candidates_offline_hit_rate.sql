WITH liked AS (
    SELECT DISTINCT user_id, movie_id
    FROM ratings_history_split SEMI JOIN user_vectors_fuse USING (user_id)
    WHERE phase = 'future' AND rating >= 4
), scored AS (
    SELECT user_id, movie_id,
           coalesce(list_dot_product(user_embedding, embedding) / nullif(sqrt(
               list_dot_product(user_embedding, user_embedding)
               * list_dot_product(embedding, embedding)), 0), 0) AS score
    FROM user_vectors_fuse JOIN movie_vectors_load ON len(user_embedding) = len(embedding)
), nearest AS (
    SELECT user_id, movie_id,
           row_number() OVER (PARTITION BY user_id ORDER BY round(score, 12) DESC, movie_id)
               AS place
    FROM scored
    QUALIFY place <= 10
)
SELECT user_id, count(*) AS relevant_movies, count(place)::INTEGER AS hits,
       count(place) / count(*) AS recall, min(place)::INTEGER AS first_hit_rank
FROM liked LEFT JOIN nearest USING (user_id, movie_id)
GROUP BY user_id
