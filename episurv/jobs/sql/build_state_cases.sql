SELECT region, updatedate, new_cases::DOUBLE AS new_cases,
       sum(new_cases::DOUBLE) OVER (PARTITION BY region ORDER BY updatedate) AS case_count,
       population, (snapshot_date - updatedate)::INT AS days_past
FROM (
    FROM snapshot_cells
    WHERE file_name IN (SELECT file_name FROM latest_state_snapshots)
    QUALIFY file_name = max(file_name) OVER (PARTITION BY region, updatedate)
)
QUALIFY case_count > 0 AND new_cases IS NOT NULL
