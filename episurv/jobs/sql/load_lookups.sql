SELECT file_name, left(line, comma - 1) AS lookup_key,
       last(substr(line, comma + 1) ORDER BY line_id) AS lookup_value, count(*) AS line_count
FROM (
    SELECT *, trim(line_text, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS line,
           strpos(line, ',') AS comma
    FROM lookup_lines
)
WHERE comma > 1 AND comma < length(line)
GROUP BY file_name, lookup_key
