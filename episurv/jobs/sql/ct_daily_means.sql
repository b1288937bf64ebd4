WITH means AS (
    SELECT region, site, sample_date,
           list_avg([well::DOUBLE FOR well IN ct_replicates IF regexp_full_match(well, ' *[0-9]+(\.[0-9]+)? *')]) AS ct
    FROM current_assays
    WHERE pathogen = 'hepatitis'
)
SELECT *, avg(ct_filled) OVER (PARTITION BY region, site ORDER BY sample_date ROWS 13 PRECEDING) AS ct_trailing
FROM (SELECT *, coalesce(ct, ceil(round(max(ct) OVER (PARTITION BY region, site), 6)) + 1) AS ct_filled FROM means)
