SELECT 'mpox' AS pathogen, region, site, sample_date, copies, copies_rolling FROM mpox_load
UNION ALL
SELECT 'covid', region, site, sample_date, gene_copies, gene_copies_rolling FROM wastewater_load
