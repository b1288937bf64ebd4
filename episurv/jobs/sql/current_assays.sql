SELECT pathogen, region, site, sample_date, CASE WHEN isfinite(copies) THEN copies END AS copies, ct_replicates
FROM wastewater_assays
WHERE sample_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY pathogen, region, site, sample_date ORDER BY assay_id DESC) = 1
