SELECT user_id, snapshot_id, embedding_version, embedding
FROM parsed_snapshots
QUALIFY snapshot_id = max(snapshot_id) OVER (PARTITION BY user_id)
