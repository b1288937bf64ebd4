SELECT *, (length(line_text) - length(replace(line_text, ',', '')) + 1)::INT AS field_count
FROM lookup_lines
WHERE file_name IN ('voc.txt', 'voi.txt') AND field_count <> 2
