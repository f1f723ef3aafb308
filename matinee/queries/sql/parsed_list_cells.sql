-- Every distinct list cell of the metadata, with its clean list.
WITH cells AS (
    SELECT DISTINCT
           unnest([genres, keywords, spoken_languages, production_countries, production_companies])
               AS cell
    FROM movie_metadata
), trimmed AS (
    SELECT cell,
           regexp_replace(cell, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') AS text
    FROM cells
    WHERE cell IS NOT NULL
), respelled AS (
    SELECT *, array_to_string([
               CASE WHEN t = 'None' THEN 'null'
                    WHEN t IN ('True', 'False') THEN lower(t)
                    WHEN t LIKE '''%''' THEN
                        '"' || replace(replace(t[2:-2], '\''', ''''), '"', '\"') || '"'
                    ELSE t END
               FOR t IN regexp_extract_all(
                   text, '(?s)"(?:[^"\\]|\\.)*"|''(?:[^''\\]|\\.)*''|None|True|False|.')
           ], '') AS json_text
    FROM trimmed
), split AS (
    SELECT cell,
           CASE WHEN text[1] IN ('[', '{') AND json_valid(json_text) THEN [
                    CASE WHEN json_type(item) = 'OBJECT'
                         THEN coalesce(nullif(item ->> 'name', ''),
                                       nullif(item ->> 'english_name', ''),
                                       item ->> 'iso_639_1')
                         ELSE item ->> '$' END
                    FOR item IN json_extract(
                        if(text[1] = '{', '[' || json_text || ']', json_text), '$[*]')]
                ELSE string_split(text, if(contains(text, '|'), '|', ',')) END AS raw_items
    FROM respelled
), cleaned AS (
    SELECT cell,
           [trim(regexp_replace(x, '(?:[\t-\r\x1c-\x1f\x85\pZ\x00]|<[^>]+>)+', ' ', 'g'))
            FOR x IN raw_items] AS items
    FROM split
)
SELECT cell,
       list_filter(items, lambda item, i:
           item <> '' AND list_position([lower(x) FOR x IN items], lower(item)) = i) AS items
FROM cleaned
