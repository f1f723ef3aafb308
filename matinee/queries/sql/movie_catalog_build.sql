SELECT movie_id, imdb_id, tmdb_id, title, original_title, release_year, adult, original_language,
       genres_list, keywords_list, top_user_tags, spoken_languages_list, production_countries_list,
       production_companies_list, tagline, overview, embedding_text
FROM documented_movies
WHERE title <> ''
  AND (overview <> '' OR tagline <> '' OR len(genres_list || keywords_list || top_user_tags) > 0)
