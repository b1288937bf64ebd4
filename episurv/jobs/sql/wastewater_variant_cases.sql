SELECT region, site, sample_date, group_key, prevalence / 100 * cases_rolling AS variant_cases
FROM wastewater_prevalence_smoothed
JOIN wastewater_load USING (region, site, sample_date)
JOIN (SELECT *, date AS sample_date FROM site_case_rates) USING (region, site, sample_date)
WHERE prevalence IS NOT NULL
