SELECT movie_id, embedding_text FROM documented_movies
