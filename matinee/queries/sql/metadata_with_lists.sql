SELECT m.*,
       coalesce(g.items, []) AS genres_list,
       coalesce(k.items, []) AS keywords_list,
       coalesce(l.items, []) AS spoken_languages_list,
       coalesce(c.items, []) AS production_countries_list,
       coalesce(p.items, []) AS production_companies_list
FROM movie_metadata m
LEFT JOIN parsed_list_cells g ON g.cell = m.genres
LEFT JOIN parsed_list_cells k ON k.cell = m.keywords
LEFT JOIN parsed_list_cells l ON l.cell = m.spoken_languages
LEFT JOIN parsed_list_cells c ON c.cell = m.production_countries
LEFT JOIN parsed_list_cells p ON p.cell = m.production_companies
