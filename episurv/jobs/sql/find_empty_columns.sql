SELECT *, filled_rows = 0 AS is_empty, max(filled_rows) OVER (PARTITION BY column_name) = 0 AS dropped
FROM (
    UNPIVOT (
        SELECT region, count(COLUMNS(* EXCLUDE (row_id, region)))
        FROM (SELECT DISTINCT * FROM sgtf_tests)
        GROUP BY region
    )
    ON COLUMNS(* EXCLUDE (region)) INTO NAME column_name VALUE filled_rows
)
