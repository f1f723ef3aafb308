-- Every snapshot row with its vector and its version's time, each null where it cannot be read.
WITH parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(embedding, '\s*\[[-+0-9.eE,\s]*[0-9]\s*\]\s*')
                     AND json_valid(embedding)
                THEN try_cast(embedding::JSON AS DOUBLE[]) END AS numbers,
           if(len(embedding_version) = 14, '20', '') || embedding_version AS full_name
    FROM user_snapshots
)
SELECT snapshot_id, user_id, embedding_version, created_at,
       if(len([x FOR x IN numbers IF isfinite(x)]) = len(numbers), numbers, NULL) AS embedding,
       CASE WHEN regexp_full_match(full_name, '\d{4}(-\d\d){4}')
            THEN timezone('UTC', try_strptime(full_name, '%Y-%m-%d-%H-%M')) END AS version_time
FROM parsed
