WITH counted AS (
    SELECT movie_id,
           lower(trim(regexp_replace(tag, '(?:[\t-\r\x1c-\x1f\x85\pZ\x00]|<[^>]+>)+', ' ', 'g')))
               AS clean_tag,
           count(*) AS uses
    FROM movie_tags
    GROUP BY ALL
)
SELECT movie_id,
       list(clean_tag ORDER BY uses DESC, clean_tag)[:15] AS top_user_tags,
       list(uses ORDER BY uses DESC)[:15] AS tag_counts
FROM counted
WHERE movie_id IS NOT NULL AND clean_tag <> ''
GROUP BY movie_id
