WITH case_days AS (
    SELECT region, site, date, case_rate * 100000 AS cases_per_100k
    FROM site_case_rates rates
    SEMI JOIN wastewater_load USING (region, site)
    WHERE date > (SELECT min(sample_date) FROM wastewater_load WHERE region = rates.region)
),
spans AS (
    SELECT region, site, min(sample_date) AS first_day, max(sample_date) AS last_day
    FROM wastewater_lineages
    GROUP BY ALL
)
SELECT region, site, date, gene_copies, gene_copies_rolling, cases_per_100k,
       coalesce(date BETWEEN first_day AND last_day, false) AS has_lineage_data
FROM (FROM (SELECT *, sample_date AS date FROM wastewater_load) FULL JOIN case_days USING (region, site, date))
LEFT JOIN spans USING (region, site)
