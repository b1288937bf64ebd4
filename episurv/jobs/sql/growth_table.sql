SELECT row_id, region, lineage, variant_name, total_count, recent_counts, est_proportion, now_proportion,
       now_proportion_str, growth_rate, growth_rate_str,
       CASE WHEN growth_rate IS NULL OR isnan(growth_rate) THEN NULL
            WHEN growth_rate > 0.05 THEN 'rising'
            WHEN growth_rate < -0.05 THEN 'falling'
            ELSE 'steady' END AS trend,
       first_value(first_date) OVER report AS first_date, first_value(last_date) OVER report AS last_date,
       first_value(report_date) OVER report AS report_date
FROM growth_reports
WHERE feed = 'clinical'
WINDOW report AS (PARTITION BY region ORDER BY row_id)
QUALIFY total_count > 5
