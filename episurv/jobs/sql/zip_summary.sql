SELECT region, ziptext, coalesce(sequenced, 0) AS sequences, case_count,
       if(sequenced IS NULL, 0, sequenced / nullif(case_count, 0)) AS fraction,
       row_number() OVER (PARTITION BY region ORDER BY sequences DESC, ziptext)::INT AS position
FROM latest_zip_status
LEFT JOIN (SELECT region, zipcode AS ziptext, count(*) AS sequenced FROM build_sequences GROUP BY ALL)
    USING (region, ziptext)
