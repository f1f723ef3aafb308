SELECT rows_in,
       rows_in - complete AS rows_dropped_null,
       complete - rows_out AS rows_dropped_invalid,
       rows_out, users_seen, users_kept,
       users_seen - users_kept AS users_skipped,
       (SELECT count(*) FROM ratings_history_split WHERE phase = 'history') AS history_events,
       (SELECT count(*) FROM ratings_history_split WHERE phase = 'future') AS future_events,
       users_with_long_embedding, users_with_short_embedding
FROM (
    SELECT (SELECT count(*) FROM ratings) AS rows_in,
           (SELECT count(*) FROM ratings WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(rating))
               AS complete,
           (SELECT count(*) FROM ratings_clean) AS rows_out,
           (SELECT count(DISTINCT user_id) FROM ratings_clean) AS users_seen,
           count(*) AS users_kept,
           count(long_term_embedding) AS users_with_long_embedding,
           count(short_term_embedding) AS users_with_short_embedding
    FROM user_profiles_bootstrap
)
