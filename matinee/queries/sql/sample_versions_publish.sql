WITH placed AS (
    SELECT *,
           row_number() OVER (PARTITION BY user_id ORDER BY rating_ts, movie_id)
               <= floor(count(*) OVER (PARTITION BY user_id) * 0.7::DOUBLE) AS in_history
    FROM ratings_keep_latest
    QUALIFY count(*) OVER (PARTITION BY user_id) >= 5
), history AS (
    SELECT *, (max(rating_ts) OVER (PARTITION BY user_id) - rating_ts) / 86400 AS age
    FROM placed
    WHERE in_history
), users_with_taste AS (
    SELECT user_id FROM history SEMI JOIN movie_vectors_load USING (movie_id)
    GROUP BY user_id
    HAVING sum(greatest(rating - 3.5, 0) * pow(0.5, age / 180)) > 1e-8
)
SELECT 'v0001' AS version_name, count(*) AS row_count, false AS is_latest, count(*) AS rows_read,
       count(DISTINCT user_id) AS distinct_users, avg(label) AS avg_label
FROM offline_samples_build
UNION ALL
SELECT 'v0002', count(*), true, count(*), count(DISTINCT user_id), avg(rating)
FROM placed SEMI JOIN users_with_taste USING (user_id) SEMI JOIN movie_vectors_load USING (movie_id)
WHERE NOT in_history
