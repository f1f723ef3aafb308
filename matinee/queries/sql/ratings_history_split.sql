WITH placed AS (
    SELECT *,
           row_number() OVER (PARTITION BY user_id ORDER BY rating_ts, movie_id, rating) AS place,
           count(*) OVER (PARTITION BY user_id) AS total,
           floor(total * 0.7::DOUBLE) AS history_size
    FROM ratings_clean
)
SELECT user_id,
       if(place <= history_size, 'history', 'future') AS phase,
       if(place <= history_size, place, place - history_size)::INTEGER AS event_order,
       movie_id, rating, rating_ts,
       to_timestamp(if(rating_ts <= 253402300799, rating_ts, NULL)) AS event_time
FROM placed
WHERE total >= 5
