SELECT movie_id, field_name, snippet FROM entry_snippets
