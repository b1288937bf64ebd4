WITH windows AS (SELECT unnest([7, 30, 183, 365]) AS window_days)
SELECT region, window_days, ziptext, sequences, case_count,
       if(case_count IS NULL, 0, sequences / nullif(case_count, 0)) AS fraction,
       row_number() OVER (PARTITION BY region, window_days ORDER BY sequences DESC, ziptext)::INT AS position
FROM (
    SELECT region, window_days, ziptext, max_by(case_count, updatedate) AS case_count
    FROM build_zip_cases
    JOIN windows ON days_past <= window_days
    GROUP BY ALL
)
JOIN (
    SELECT region, window_days, zipcode AS ziptext, count(*) AS sequences
    FROM build_sequences
    JOIN windows ON days_past <= window_days
    GROUP BY ALL
) USING (region, window_days, ziptext)
QUALIFY position <= 66
