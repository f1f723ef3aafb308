SELECT user_id,
       coalesce(long_term_embedding, short_term_embedding) AS embedding,
       if(long_term_embedding IS NULL, 'short_term', 'long_term') AS vector_source
FROM user_profiles_bootstrap
WHERE embedding IS NOT NULL
