-- The snippets of the catalog, numbered by entry because entries can repeat.
WITH fields AS (
    SELECT row_number() OVER () AS entry_no, movie_id, [
        ['title', 'Title', title],
        ['original_title', 'Original title', original_title],
        ['genres_list', 'Genres', array_to_string(genres_list, ', ')],
        ['tagline', 'Tagline', tagline],
        ['overview', 'Overview', overview],
        ['keywords_list', 'Keywords', array_to_string(keywords_list, ', ')],
        ['top_user_tags', 'User tags', array_to_string(top_user_tags, ', ')],
        ['original_language', 'Original language', original_language],
        ['spoken_languages_list', 'Spoken languages', array_to_string(spoken_languages_list, ', ')],
        ['production_countries_list', 'Production countries',
         array_to_string(production_countries_list, ', ')],
        ['production_companies_list', 'Production companies',
         array_to_string(production_companies_list, ', ')],
        ['adult', 'Adult', trim(regexp_replace(adult, '[\t-\r\x1c-\x1f\x85\pZ]+', ' ', 'g'))],
        ['release_year', 'Release year', release_year]] AS triples
    FROM movie_catalog_build
)
SELECT entry_no, movie_id, field[1] AS field_name, field[2] || ': ' || field[3] AS snippet
FROM (SELECT *, unnest(triples) AS field FROM fields)
WHERE field[3] <> ''
