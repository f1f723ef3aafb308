SELECT * FROM movie_metadata WHERE tmdb_id IN (SELECT tmdb_id FROM movie_links)
