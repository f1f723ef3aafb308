SELECT event_id, user_id, movie_id, user_embedding, movie_embedding, label,
       CASE WHEN place <= floor(total * 0.7::DOUBLE) THEN 'train'
            WHEN place <= floor(total * (0.7::DOUBLE + 0.1::DOUBLE)) THEN 'val'
            ELSE 'test' END AS dataset_split
FROM (SELECT *, row_number() OVER (ORDER BY export_time, event_id) AS place,
             count(*) OVER () AS total
      FROM online_samples_stream)
