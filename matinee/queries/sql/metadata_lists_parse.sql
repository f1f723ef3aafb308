SELECT tmdb_id, COLUMNS('_list$') FROM metadata_with_lists
