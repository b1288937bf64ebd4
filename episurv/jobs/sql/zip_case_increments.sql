SELECT *, greatest(level - lag(level, 1, 0) OVER series, 0) AS increment
FROM (
    SELECT region, ziptext, updatedate::DATE AS updatedate,
           coalesce(max_by(case_count, object_id) FILTER (isfinite(case_count)), 0) AS level
    FROM case_reports
    WHERE pathogen = 'covid' AND ziptext IS NOT NULL AND updatedate IS NOT NULL
    GROUP BY ALL
)
WINDOW series AS (PARTITION BY region, ziptext ORDER BY updatedate)
