SELECT region, ziptext, reported_total, increment_total, rebuilt_total,
       rebuilt_total - reported_total AS difference, falls, gap_days
FROM (
    SELECT region, ziptext, max_by(level, updatedate) AS reported_total, sum(increment) AS increment_total,
           count(*) FILTER (level < previous) AS falls
    FROM (
        SELECT *, lag(level) OVER (PARTITION BY region, ziptext ORDER BY updatedate) AS previous
        FROM zip_case_increments
    )
    GROUP BY ALL
)
JOIN (
    SELECT region, ziptext, max_by(case_count, updatedate) AS rebuilt_total,
           count(*) - count(new_cases) AS gap_days
    FROM build_zip_cases
    GROUP BY ALL
) USING (region, ziptext)
