WITH sampled AS (
    SELECT region, zipcode AS ziptext, collection_date AS updatedate, count(*) AS sequenced
    FROM build_sequences
    GROUP BY ALL
),
totals AS (
    SELECT region, ziptext, updatedate, sequenced,
           max(coalesce(case_count, 0)) OVER (PARTITION BY region, ziptext ORDER BY updatedate) AS cases
    FROM build_zip_cases
    FULL JOIN (FROM sampled SEMI JOIN build_zip_cases USING (region, ziptext)) USING (region, ziptext, updatedate)
),
weeks AS (
    SELECT region, ziptext, updatedate - dayofweek(updatedate)::INT AS epiweek,
           sum(if(rise >= 0.001, rise, 0)) AS new_cases, sum(sequenced)::BIGINT AS new_sequences
    FROM (SELECT *, cases - lag(cases) OVER (PARTITION BY region, ziptext ORDER BY updatedate) AS rise FROM totals)
    GROUP BY ALL
)
SELECT *, new_sequences / nullif(new_cases, 0) AS fraction FROM weeks WHERE new_sequences > 0
