WITH totals AS (
    SELECT region, date, max(coalesce(reported, 0)) OVER series AS cases,
           coalesce(sequenced, 0) AS new_sequences, sum(coalesce(sequenced, 0)) OVER series::BIGINT AS sequences
    FROM (SELECT region, updatedate AS date, sum(case_count) AS reported FROM build_cases GROUP BY ALL)
    FULL JOIN (SELECT region, collection_date AS date, count(*) AS sequenced FROM build_sequences GROUP BY ALL)
        USING (region, date)
    WINDOW series AS (PARTITION BY region ORDER BY date)
)
SELECT region, date, cases, if(rise >= 0.001, rise, 0) AS new_cases, new_sequences, sequences
FROM (SELECT *, cases - lag(cases) OVER (PARTITION BY region ORDER BY date) AS rise FROM totals)
