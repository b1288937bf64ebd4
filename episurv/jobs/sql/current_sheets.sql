SELECT region, site, sample_date, shares
FROM wastewater_lineages
WHERE sample_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY region, site, sample_date ORDER BY row_id DESC) = 1
