SELECT file_name,
       CASE WHEN file_text IS NULL THEN 'missing'
            WHEN md5(file_text) = expected_md5 THEN 'ok'
            ELSE 'mismatch' END AS status,
       md5(file_text) AS actual_md5,
       strlen(file_text) AS size_bytes
FROM delivered_files
