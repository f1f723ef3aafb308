SELECT 1 AS load_no, count(*) AS rows_appended, count(*) AS table_rows,
       count(DISTINCT user_id) AS table_users, avg(label) AS table_avg_label
FROM offline_samples_build
WHERE rating_ts < 1577836800
UNION ALL
SELECT 2, count(*) FILTER (rating_ts >= 1577836800), count(*), count(DISTINCT user_id), avg(label)
FROM offline_samples_build
