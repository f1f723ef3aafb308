SELECT user_id, movie_id, rating, rating_ts
FROM ratings
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND NOT isnan(rating)
  AND rating BETWEEN 0.5 AND 5 AND rating_ts > 0
