WITH observed AS (
    SELECT region, 'case_reports' AS feed, pathogen, if(pathogen = 'covid', ziptext, NULL) AS series,
           updatedate::DATE AS day
    FROM case_reports
    WHERE pathogen <> 'covid' OR ziptext IS NOT NULL
    UNION SELECT region, 'wastewater_assays', pathogen, site, sample_date FROM wastewater_assays
    UNION SELECT region, 'wastewater_lineages', 'covid', site, sample_date FROM wastewater_lineages
    UNION SELECT region, 'sgtf_tests', 'covid', NULL, test_date FROM sgtf_tests
)
-- A series is wrapped in a list so that one without a name counts too.
SELECT region, feed, pathogen, max(day) AS last_date, (DATE '2024-01-21' - max(day))::INT AS days_behind,
       count(DISTINCT [series]) AS series,
       count(DISTINCT [series]) - count(DISTINCT [series]) FILTER (day >= DATE '2023-12-31') AS silent_series
FROM observed
WHERE day <= DATE '2024-01-21'
GROUP BY ALL
