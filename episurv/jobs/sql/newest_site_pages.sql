SELECT *
FROM wastewater_site_pages
SEMI JOIN (
    SELECT region, site
    FROM wastewater_load
    GROUP BY region, site
    QUALIFY row_number() OVER (PARTITION BY region ORDER BY min(sample_date) DESC, site) = 1
) USING (region, site)
