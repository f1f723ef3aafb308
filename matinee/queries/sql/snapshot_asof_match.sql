WITH demand AS (
    SELECT export_time, user_id, count(*) AS watch_rows FROM exported_watches GROUP BY ALL
), newest AS (
    SELECT d.*, s.version_time, s.snapshot_id
    FROM demand d ASOF LEFT JOIN user_snapshots_load s
        ON d.user_id = s.user_id AND d.export_time >= s.version_time
), searched AS (
    SELECT *,
           coalesce(sum(watch_rows) OVER (
               PARTITION BY export_time ORDER BY version_time DESC NULLS LAST
               RANGE UNBOUNDED PRECEDING EXCLUDE GROUP), 0)
           / sum(watch_rows) OVER (PARTITION BY export_time) < 0.8::DOUBLE AS reached
    FROM newest
)
SELECT export_time, user_id, watch_rows, if(reached, version_time, NULL) AS version_time,
       if(reached, snapshot_id, NULL) AS snapshot_id
FROM searched
