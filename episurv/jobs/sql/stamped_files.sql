SELECT *, split_part(file_name, '/', 1) AS feed,
       CASE WHEN regexp_full_match(file_name, '[^/]*/daily_cases_[0-9]{8}\.csv')
            THEN try_strptime(left(right(file_name, 12), 8), '%Y%m%d')::DATE END AS snapshot_date
FROM state_case_files
