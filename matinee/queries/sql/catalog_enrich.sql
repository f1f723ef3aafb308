WITH described AS (
    SELECT tmdb_id, adult, COLUMNS('_list$'),
           trim(regexp_replace(COLUMNS('title|overview|tagline|original_language|release_date'),
                               '(?:[\t-\r\x1c-\x1f\x85\pZ\x00]|<[^>]+>)+', ' ', 'g'))
    FROM metadata_with_lists
)
SELECT m.movie_id, l.imdb_id, l.tmdb_id,
       coalesce(nullif(m.title, ''), d.title, '') AS title,
       coalesce(d.original_title, '') AS original_title,
       coalesce(d.overview, '') AS overview,
       coalesce(d.tagline, '') AS tagline,
       coalesce(d.original_language, '') AS original_language,
       coalesce(d.release_date, '') AS release_date,
       d.adult,
       if(len(d.genres_list) > 0, d.genres_list, m.genres_list) AS genres_list,
       coalesce(d.keywords_list, []) AS keywords_list,
       coalesce(t.top_user_tags, []) AS top_user_tags,
       coalesce(d.spoken_languages_list, []) AS spoken_languages_list,
       coalesce(d.production_countries_list, []) AS production_countries_list,
       coalesce(d.production_companies_list, []) AS production_companies_list
FROM movie_genres_parse m
LEFT JOIN movie_links l ON l.movie_id = m.movie_id
LEFT JOIN described d ON d.tmdb_id = l.tmdb_id
LEFT JOIN movie_top_tags t ON t.movie_id = m.movie_id
