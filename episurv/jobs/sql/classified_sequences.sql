SELECT sequenced.*, voc.lookup_value AS voc_family, voi.lookup_value AS voi_family
FROM build_sequences sequenced
LEFT JOIN load_lookups voc ON voc.file_name = 'voc.txt' AND voc.lookup_key = lineage
LEFT JOIN load_lookups voi ON voi.file_name = 'voi.txt' AND voi.lookup_key = lineage
WHERE lineage IS NOT NULL
