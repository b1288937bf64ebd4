SELECT region, updatedate, new_cases, snapshot_date
FROM snapshot_cells
WHERE new_cases IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY region, updatedate ORDER BY snapshot_date DESC, file_name DESC) = 1
