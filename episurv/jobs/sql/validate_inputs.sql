SELECT *, violations = 0 AS passed
FROM (
    SELECT 'check_lookup_lines' AS check_name, count(*) AS violations FROM check_lookup_lines
    UNION ALL SELECT 'check_zip_codes', count(*) FROM check_zip_codes
    UNION ALL SELECT 'check_join_keys', count(*) FROM check_join_keys
    UNION ALL SELECT 'check_lineage_groups', count(*) FROM check_lineage_groups
)
