WITH users AS (
    SELECT *, sqrt(list_sum([x * x FOR x IN embedding])) AS size FROM current_user_vectors
), items AS (
    SELECT *, sqrt(list_sum([x * x FOR x IN embedding])) AS size FROM movie_vectors_load
), scored AS (
    SELECT user_id, movie_id,
           coalesce(list_sum(list_transform(u.embedding, lambda x, i: x * m.embedding[i]))
                    / nullif(u.size * m.size, 0), 0) AS score
    FROM users u JOIN items m ON len(u.embedding) = len(m.embedding)
)
SELECT user_id,
       (row_number() OVER (PARTITION BY user_id ORDER BY round(score, 12) DESC, movie_id))::INTEGER
           AS rank_position,
       movie_id, score
FROM scored
QUALIFY rank_position <= 10
