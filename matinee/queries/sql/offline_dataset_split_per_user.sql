WITH placed AS (
    SELECT *,
           row_number() OVER (PARTITION BY user_id ORDER BY rating_ts, movie_id, label) AS place,
           (place - 0.5::DOUBLE) / count(*) OVER (PARTITION BY user_id) AS middle,
           md5_number_lower(user_id || ':' || movie_id) / (pow(2, 64) - 1) * 0.2 - 0.1 AS jitter,
           least(greatest(label + jitter, 0.5), 5) AS rating_jittered
    FROM offline_samples_build
)
SELECT user_id, place::INTEGER AS seq_order, movie_id, user_embedding, movie_embedding,
       label AS rating_raw, rating_jittered,
       1 / (1 + exp(-5 * ((rating_jittered - 0.5) / 4.5 - 0.5))) AS label,
       CASE WHEN middle < 0.7 THEN 'train' WHEN middle < 0.8 THEN 'val' ELSE 'test' END
           AS dataset_split
FROM placed
