SELECT user_id, event_order, movie_id, rating, rating_ts,
       rating >= 4 AS is_positive,
       rating - avg(rating) OVER own AS rating_centered,
       pow(0.5, (max(rating_ts) OVER own - rating_ts) / 86400 / 180) AS time_weight
FROM ratings_history_split
WHERE phase = 'history'
WINDOW own AS (PARTITION BY user_id)
