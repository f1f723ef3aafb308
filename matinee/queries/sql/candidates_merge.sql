WITH firsts AS (
    SELECT * RENAME (rank_position AS list_rank)
    FROM (SELECT * FROM recommend_candidates UNION ALL SELECT * FROM candidates_popular)
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY category) = 1
)
SELECT user_id,
       (row_number() OVER (PARTITION BY user_id ORDER BY category, list_rank))::INTEGER
           AS rank_position,
       movie_id, category, score
FROM firsts
QUALIFY rank_position <= 20
