WITH fresh AS (SELECT * FROM online_user_vectors SEMI JOIN events_after_cursor USING (user_id))
SELECT user_id,
       fresh.embedding IS NOT NULL AS refreshed,
       if(refreshed, '2025-04-15-00-00', stored.embedding_version) AS embedding_version,
       if(refreshed, stored.embedding_version, NULL) AS previous_version,
       coalesce(fresh.embedding, stored.embedding) AS embedding
FROM current_user_vectors AS stored FULL JOIN fresh USING (user_id)
