SELECT user_id,
       coalesce(if(s IS NULL, l, list_transform(l, lambda x, i: 0.4 * x + 0.6 * s[i])), s)
           AS user_embedding,
       CASE WHEN s IS NULL THEN 'long_term' WHEN l IS NULL THEN 'short_term' ELSE 'both' END
           AS blend_source
FROM (SELECT user_id, long_term_embedding AS l, short_term_embedding AS s
      FROM user_profiles_bootstrap)
WHERE coalesce(l, s) IS NOT NULL
