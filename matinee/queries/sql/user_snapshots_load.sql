SELECT user_id, version_time, max(snapshot_id) AS snapshot_id,
       arg_max(embedding, snapshot_id) AS embedding
FROM parsed_snapshots
WHERE version_time IS NOT NULL AND embedding IS NOT NULL
GROUP BY user_id, version_time
