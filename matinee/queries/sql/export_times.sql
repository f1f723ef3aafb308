WITH named AS (
    SELECT if(len(export_version) = 12, '20', '') || export_version AS full_name
    FROM export_runs
    WHERE regexp_full_match(export_version, '\d{12}|\d{14}')
)
SELECT DISTINCT timezone('UTC', try_strptime(full_name, '%Y%m%d%H%M%S')) AS export_time
FROM named
WHERE export_time IS NOT NULL
