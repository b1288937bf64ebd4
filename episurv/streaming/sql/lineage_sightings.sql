SELECT region, lineage, min(sample_date) AS first_date, first(site ORDER BY sample_date, site) AS first_site,
       max(sample_date) AS last_date, count(DISTINCT site) AS sites
FROM (SELECT region, site, sample_date, unnest(shares, recursive := true) FROM wastewater_lineages)
WHERE sample_date IS NOT NULL AND lineage IS NOT NULL AND isfinite(pct) AND pct > 0
GROUP BY ALL
