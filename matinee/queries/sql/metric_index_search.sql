WITH directions AS (
    SELECT user_id, [coalesce(x / nullif(size, 0), 0) FOR x IN embedding] AS query
    FROM (SELECT *, sqrt(list_sum([x * x FOR x IN embedding])) AS size FROM current_user_vectors)
), scored AS (
    SELECT user_id, movie_id,
           list_sum(list_transform(query, lambda x, i: x * embedding[i])) AS inner_product,
           1 - list_sum(list_transform(query, lambda x, i: (x - embedding[i]) ** 2)) / 2 AS l2
    FROM directions JOIN movie_vectors_load ON len(query) = len(embedding)
)
SELECT metric, user_id,
       (row_number() OVER (PARTITION BY metric, user_id ORDER BY score DESC, movie_id))::INTEGER
           AS rank_position,
       movie_id, score
FROM scored UNPIVOT (score FOR metric IN (inner_product, l2))
QUALIFY rank_position <= 10
