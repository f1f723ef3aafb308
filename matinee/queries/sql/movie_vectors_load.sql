WITH readable AS (
    SELECT * FROM movie_embeddings
    WHERE movie_id IS NOT NULL AND len(embedding) > 0
      AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
)
SELECT movie_id, max(row_no) AS row_no, arg_max(embedding, row_no) AS embedding,
       count(*) AS valid_rows
FROM readable
WHERE len(embedding) = (SELECT arg_min(len(embedding), row_no) FROM readable)
GROUP BY movie_id
