WITH scored AS (
    SELECT label, round(list_cosine_similarity(user_embedding, movie_embedding), 9) AS similarity
    FROM offline_samples_build
    WHERE list_dot_product(user_embedding, user_embedding) > 0
      AND list_dot_product(movie_embedding, movie_embedding) > 0
)
SELECT floor(20 * similarity)::INTEGER AS bin_index, bin_index / 20 AS sim_bin,
       count(*) AS sample_count, avg(label) AS avg_label, min(label) AS min_label,
       max(label) AS max_label, avg(similarity) AS avg_cosine_sim
FROM scored
GROUP BY bin_index
