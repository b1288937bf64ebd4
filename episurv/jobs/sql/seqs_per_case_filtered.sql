WITH reported AS (
    SELECT region, if(grouping(ziptext) = 0, [ziptext], []) AS place, updatedate AS date, sum(case_count) AS reported
    FROM build_cases
    WHERE days_past <= 365
    GROUP BY region, updatedate, ROLLUP (ziptext)
),
sequenced AS (
    SELECT region, if(grouping(zipcode) = 0, [zipcode], []) AS place, collection_date AS date, count(*) AS samples
    FROM build_sequences
    WHERE days_past <= 365 AND provider = 'Public Lab' AND sequencer = 'Core Lab'
    GROUP BY region, collection_date, ROLLUP (zipcode)
),
totals AS (
    SELECT region, place, date, max(coalesce(reported, 0)) OVER series AS cases,
           coalesce(samples, 0) AS new_sequences, sum(coalesce(samples, 0)) OVER series::BIGINT AS sequences
    FROM reported
    FULL JOIN sequenced USING (region, place, date)
    WINDOW series AS (PARTITION BY region, place ORDER BY date)
)
SELECT region, place[1] AS ziptext, date, cases, if(rise >= 0.001, rise, 0) AS new_cases, new_sequences, sequences
FROM (SELECT *, cases - lag(cases) OVER (PARTITION BY region, place ORDER BY date) AS rise FROM totals)
LEFT JOIN (SELECT DISTINCT region, [ziptext] AS place, true AS known FROM build_zip_cases) USING (region, place)
WHERE known OR len(place) = 0
