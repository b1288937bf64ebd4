WITH calendar AS (
    SELECT region, ziptext, first_day + unnest(range(last_day - first_day + 1))::INT AS updatedate
    FROM (
        SELECT region, ziptext, min(updatedate) AS first_day, max(updatedate) AS last_day
        FROM zip_case_increments
        WHERE updatedate > DATE '2021-06-28'
        GROUP BY ALL
    )
),
daily AS (
    SELECT region, ziptext, updatedate, increment AS new_cases
    FROM zip_case_increments
    WHERE updatedate <= DATE '2021-06-28'
    UNION ALL
    SELECT region, ziptext, updatedate, max(increment) OVER week_ahead / 7
    FROM calendar
    LEFT JOIN zip_case_increments USING (region, ziptext, updatedate)
    WINDOW week_ahead AS (
        PARTITION BY region, ziptext ORDER BY updatedate ROWS BETWEEN CURRENT ROW AND 6 FOLLOWING
    )
)
SELECT region, ziptext, updatedate, new_cases,
       CASE WHEN new_cases IS NOT NULL
            THEN sum(new_cases) OVER (PARTITION BY region, ziptext ORDER BY updatedate) END AS case_count,
       population, coalesce(catchment, 'Other') AS catchment,
       (DATE '2024-01-21' - updatedate)::INT AS days_past
FROM daily
LEFT JOIN load_zip_directory ON zip = ziptext
