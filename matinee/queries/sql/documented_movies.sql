SELECT *,
       coalesce(nullif(regexp_extract(release_date, '^[0-9]{4}'), ''),
                regexp_extract(title, '\(([0-9]{4})\)$', 1)) AS release_year,
       CASE WHEN regexp_full_match(lower(adult), '[\s\pZ]*(true|1|yes)[\s\pZ]*') THEN 'Yes'
            WHEN regexp_full_match(lower(adult), '[\s\pZ]*(false|0|no)[\s\pZ]*') THEN 'No'
            ELSE '' END AS adult_label,
       concat_ws(chr(10),
           'Title: ' || nullif(title, ''),
           'Original title: '
               || if(lower(original_title) <> lower(title), nullif(original_title, ''), NULL),
           'Genres: ' || nullif(array_to_string(genres_list, ', '), ''),
           'Tagline: ' || nullif(tagline, ''),
           'Overview: ' || nullif(trim(left(overview, 2000)), ''),
           'Keywords: ' || nullif(array_to_string(keywords_list, ', '), ''),
           'User tags: ' || nullif(array_to_string(top_user_tags, ', '), ''),
           'Original language: ' || nullif(original_language, ''),
           'Spoken languages: ' || nullif(array_to_string(spoken_languages_list, ', '), ''),
           'Production countries: ' || nullif(array_to_string(production_countries_list, ', '), ''),
           'Production companies: ' || nullif(array_to_string(production_companies_list, ', '), ''),
           'Adult: ' || nullif(adult_label, ''),
           'Release year: ' || nullif(release_year, '')) AS embedding_text
FROM catalog_enrich
