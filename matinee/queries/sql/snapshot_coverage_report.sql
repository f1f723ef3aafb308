WITH totals AS (
    SELECT export_time, sum(watch_rows)::BIGINT AS watches,
           coalesce(sum(watch_rows) FILTER (snapshot_id IS NOT NULL), 0)::BIGINT AS matched_rows,
           matched_rows / watches AS coverage, min(version_time) AS oldest_match
    FROM snapshot_asof_match
    GROUP BY export_time
)
SELECT export_time, watches AS watch_rows, matched_rows, coverage,
       count(version_time) AS versions_consulted, min(version_time) AS oldest_version_time
FROM totals LEFT JOIN (SELECT DISTINCT version_time FROM parsed_snapshots)
    ON version_time <= export_time AND (coverage < 0.8::DOUBLE OR version_time >= oldest_match)
GROUP BY ALL
