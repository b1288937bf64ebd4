SELECT *
FROM (
    SELECT region, site, unnest(['gene_copies', 'gene_copies_rolling', 'cases_per_100k']) AS measure, '' AS group_key,
           date, unnest([gene_copies, gene_copies_rolling, cases_per_100k]) AS value
    FROM wastewater_vs_cases
    UNION ALL
    SELECT region, site, unnest(['copies', 'copies_rolling', 'cases_rolling']), '',
           date, unnest([copies, copies_rolling, cases_rolling])
    FROM mpox_load_vs_cases
    UNION ALL SELECT region, site, 'prevalence', group_key, sample_date, prevalence FROM wastewater_prevalence_smoothed
    UNION ALL SELECT region, site, 'variant_copies', group_key, sample_date, variant_copies FROM wastewater_variant_load
    UNION ALL SELECT region, site, 'variant_cases', group_key, sample_date, variant_cases FROM wastewater_variant_cases
)
WHERE value IS NOT NULL
