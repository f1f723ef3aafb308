WITH head AS (
    SELECT list({'rank_position': rank_position, 'category': 'popular', 'movie_id': movie_id,
                 'score': score}) AS entries
    FROM popular_movies_stream
    WHERE rank_position <= 20
)
SELECT user_id, unnest((SELECT entries FROM head), recursive := true)
FROM (SELECT user_id FROM auth_events UNION SELECT user_id FROM user_events)
