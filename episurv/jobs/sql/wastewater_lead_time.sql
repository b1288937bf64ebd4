SELECT *, correlation IS NOT NULL AND row_number() OVER (
           PARTITION BY region, site ORDER BY round(correlation, 6) DESC NULLS LAST, lead_days
       ) = 1 AS is_best
FROM (
    SELECT region, site, (date - sample_date)::INT AS lead_days, count(*) AS pair_count,
           CASE WHEN count(*) >= 3
                 AND max(copies) - min(copies) > 1e-9 * max(abs(copies))
                 AND max(case_rate) - min(case_rate) > 1e-9 * max(abs(case_rate))
                THEN corr(copies, case_rate) END AS correlation
    FROM (SELECT *, gene_copies_rolling AS copies FROM wastewater_load WHERE gene_copies_rolling IS NOT NULL)
    JOIN site_case_rates USING (region, site)
    WHERE date - sample_date BETWEEN 0 AND 21
    GROUP BY region, site, lead_days
)
