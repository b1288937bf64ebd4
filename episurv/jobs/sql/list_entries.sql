SELECT entry_id, list_name, supplied_by,
       trim(sample_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS sample_id
FROM sample_lists
