WITH cleaned AS (
    SELECT movie_id,
           trim(regexp_replace(coalesce(COLUMNS('title|genres'), ''),
                               '(?:[\t-\r\x1c-\x1f\x85\pZ\x00]|<[^>]+>)+', ' ', 'g'))
    FROM movies
), split AS (
    SELECT movie_id, title,
           [trim(g) FOR g IN string_split(genres, '|')
            IF trim(g) <> '' AND genres <> '(no genres listed)'] AS items
    FROM cleaned
)
SELECT movie_id, title,
       list_filter(items, lambda g, i: list_position([lower(x) FOR x IN items], lower(g)) = i)
           AS genres_list
FROM split
