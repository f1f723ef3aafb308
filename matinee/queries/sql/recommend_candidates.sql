SELECT user_id, rank_position, 'embedding' AS category, movie_id, score
FROM candidates_exact SEMI JOIN merged_logs USING (user_id)
UNION ALL
SELECT * FROM candidates_popular ANTI JOIN candidates_exact USING (user_id)
