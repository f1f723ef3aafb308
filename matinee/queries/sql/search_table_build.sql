SELECT movie_id,
       [if(size > 0, x / size, 0) FOR x IN embedding]::FLOAT[] AS embedding,
       len(embedding)::INTEGER AS embedding_dim
FROM (SELECT *, sqrt(list_dot_product(embedding, embedding)) AS size FROM movie_vectors_load)
