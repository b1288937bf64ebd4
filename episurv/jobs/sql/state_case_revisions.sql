SELECT region, updatedate, count(*) AS snapshots,
       first(new_cases ORDER BY snapshot_date, file_name) AS first_cases,
       last(new_cases ORDER BY snapshot_date, file_name) AS last_cases,
       count(*) FILTER (new_cases <> previous) AS revisions,
       max(snapshot_date) FILTER (new_cases <> previous) AS last_revised
FROM (
    SELECT *, lag(new_cases) OVER (PARTITION BY region, updatedate ORDER BY snapshot_date, file_name) AS previous
    FROM snapshot_cells
    WHERE new_cases IS NOT NULL
)
GROUP BY region, updatedate
HAVING min(new_cases) < max(new_cases)
