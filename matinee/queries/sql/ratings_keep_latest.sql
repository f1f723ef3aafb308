SELECT *, count(*) OVER (PARTITION BY user_id, movie_id) AS times_rated
FROM ratings_clean
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rating_ts DESC, rating DESC) = 1
