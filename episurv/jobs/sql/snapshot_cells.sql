WITH files AS (
    SELECT file_name, snapshot_date, string_split(replace(file_text, chr(13) || chr(10), chr(10)), chr(10)) AS lines
    FROM stamped_files
    WHERE snapshot_date IS NOT NULL
),
file_lines AS (
    SELECT file_name, snapshot_date, string_split(lines[1], ',') AS header,
           string_split(unnest(lines), ',') AS fields, generate_subscripts(lines, 1) AS line_number
    FROM files
),
cells AS (
    SELECT file_name, snapshot_date, line_number, fields[2] AS people, fields[3] AS region,
           unnest(header) AS title, unnest(fields) AS cell, generate_subscripts(header, 1) AS column_number
    FROM file_lines
    WHERE line_number > 1 AND fields[3] <> ''
)
SELECT file_name, snapshot_date, region, try_strptime(title, '%d-%m-%Y')::DATE AS updatedate,
       CASE WHEN regexp_full_match(cell, '-?[0-9]{1,15}') THEN cell::BIGINT END AS new_cases,
       CASE WHEN regexp_full_match(people, '-?[0-9]{1,15}') THEN people::BIGINT END AS population
FROM cells
WHERE column_number > 3 AND regexp_full_match(title, '[0-9]{2}-[0-9]{2}-[0-9]{4}') AND updatedate IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY file_name, region, updatedate ORDER BY line_number DESC, column_number DESC
) = 1
