SELECT movie_id, title, release_year, adult_label FROM documented_movies
