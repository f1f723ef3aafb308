SELECT user_id,
       count(*) AS num_total,
       count(*) FILTER (phase = 'history') AS num_history,
       count(*) FILTER (phase = 'future') AS num_future,
       min(rating_ts) AS first_ts,
       max(rating_ts) FILTER (phase = 'history') AS last_history_ts,
       max(rating_ts) AS last_ts,
       avg(rating) FILTER (phase = 'history') AS avg_history_rating,
       stddev_samp(rating) FILTER (phase = 'history') AS std_history_rating,
       (last_ts - first_ts) / 86400 AS activity_span_days,
       ln(1 + num_history) AS profile_confidence
FROM ratings_history_split
GROUP BY user_id
