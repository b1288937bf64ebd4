SELECT region, site, pathogen, min(sample_date) AS first_date, max(sample_date) AS last_date,
       count(*) AS sample_days, date_trunc('month', min(sample_date))::DATE AS range_start,
       last_day(max(sample_date)) + 1 AS range_end
FROM current_assays
GROUP BY ALL
