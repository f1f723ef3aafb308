WITH placed AS (
    SELECT *, if(export_time <= TIMESTAMPTZ '2025-04-01 00:00:00+00', 1, 2) AS run_no,
           row_number() OVER (PARTITION BY run_no ORDER BY export_time, event_id) AS place,
           count(*) OVER (PARTITION BY run_no) AS total
    FROM online_samples_stream
)
SELECT run_no,
       CASE WHEN place <= floor(total * 0.7::DOUBLE) THEN 'train'
            WHEN place <= floor(total * (0.7::DOUBLE + 0.1::DOUBLE)) THEN 'val'
            ELSE 'test' END AS dataset_split,
       count(*) AS row_count, avg(label) AS avg_label,
       min(event_id) AS first_event_id, max(event_id) AS last_event_id
FROM placed
GROUP BY ALL
