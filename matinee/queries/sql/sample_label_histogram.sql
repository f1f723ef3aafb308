SELECT label AS label_value, count(*) AS row_count FROM offline_samples_build GROUP BY label
