WITH chained AS (
    SELECT *, row_number() OVER chain AS place,
           lag(embedding_version) OVER chain AS previous_version,
           lead(snapshot_id) OVER chain IS NULL AS is_current,
           lag(embedding) OVER chain AS previous
    FROM parsed_snapshots
    WINDOW chain AS (PARTITION BY user_id ORDER BY snapshot_id)
)
SELECT snapshot_id, user_id, place::INTEGER AS sequence_no, embedding_version, previous_version,
       is_current,
       CASE WHEN len(embedding) = len(previous) AND list_dot_product(embedding, embedding) > 0
                 AND list_dot_product(previous, previous) > 0
            THEN list_cosine_similarity(embedding, previous) END AS cosine_to_previous
FROM chained
