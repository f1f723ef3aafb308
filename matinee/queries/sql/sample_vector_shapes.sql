WITH sets AS (
    SELECT 'offline' AS dataset_name,
           list(len(user_embedding)) AS user_sizes, list(len(movie_embedding)) AS movie_sizes
    FROM offline_samples_build
    UNION ALL
    SELECT 'online', list(len(user_embedding)), list(len(movie_embedding))
    FROM online_samples_build
), sorted AS (
    SELECT dataset_name, unnest(['user_embedding', 'movie_embedding']) AS vector_column,
           list_sort(coalesce(unnest([user_sizes, movie_sizes]), []))::INTEGER[] AS sizes
    FROM sets
)
SELECT dataset_name, vector_column, len(sizes) AS row_count, sizes[1] AS dim_min,
       sizes[-1] AS dim_max, dim_median, len([s FOR s IN sizes IF s <> dim_median]) AS odd_rows
FROM (SELECT *, sizes[(len(sizes) + 1) // 2] AS dim_median FROM sorted)
