SELECT region, site, sample_date, group_key, prevalence / 100 * gene_copies_rolling AS variant_copies
FROM wastewater_prevalence_smoothed
JOIN wastewater_load USING (region, site, sample_date)
WHERE variant_copies IS NOT NULL
