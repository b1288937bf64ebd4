SELECT table_name, region, count(*) AS row_count
FROM (
    SELECT 'sgtf_weekly' AS table_name, region FROM sgtf_daily GROUP BY region, test_date - dayofweek(test_date)::INT
    UNION ALL SELECT 'seqs_per_case', region FROM seqs_per_case
    UNION ALL SELECT 'weekly_sampling_fraction', region FROM weekly_sampling_fraction
    UNION ALL SELECT 'zip_summary', region FROM zip_summary
    UNION ALL SELECT 'variant_summary', region FROM variant_summary
    UNION ALL SELECT 'lineage_counts', region FROM lineage_counts
    UNION ALL SELECT 'variant_over_time', region FROM variant_over_time
    UNION ALL SELECT 'growth_table', region FROM growth_table
    UNION ALL SELECT 'wastewater_vs_cases', region FROM wastewater_vs_cases
    UNION ALL SELECT 'wastewater_prevalence_smoothed', region FROM wastewater_prevalence_smoothed
    UNION ALL SELECT 'mpox_load_vs_cases', region FROM mpox_load_vs_cases
)
GROUP BY ALL
