SELECT tmdb_id,
       trim(regexp_replace(
           coalesce(COLUMNS('title|overview|tagline|original_language|release_date'), ''),
           '(?:[\t-\r\x1c-\x1f\x85\pZ\x00]|<[^>]+>)+', ' ', 'g'))
FROM movie_metadata
