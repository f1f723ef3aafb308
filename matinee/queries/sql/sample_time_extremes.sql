SELECT 'earliest' AS time_end, (row_number() OVER (ORDER BY rating_ts))::INTEGER AS rank_position,
       rating_ts
FROM offline_samples_build
QUALIFY rank_position <= 5
UNION ALL
SELECT 'latest', (row_number() OVER (ORDER BY rating_ts DESC))::INTEGER AS rank_position, rating_ts
FROM offline_samples_build
QUALIFY rank_position <= 5
