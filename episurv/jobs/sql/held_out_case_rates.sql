WITH examples AS (
    SELECT region, site, sample_date, case_rate * 100000 AS actual
    FROM wastewater_load
    JOIN site_case_rates USING (region, site)
    WHERE date = sample_date AND gene_copies > 0
),
baselines AS (
    SELECT region, site, median(actual) AS baseline
    FROM examples
    WHERE sample_date <= DATE '2023-07-01'
    GROUP BY ALL
    HAVING count(*) >= 21
)
SELECT * FROM examples JOIN baselines USING (region, site) WHERE sample_date > DATE '2023-07-01'
