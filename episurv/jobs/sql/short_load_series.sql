SELECT region, site, count(gene_copies) AS measurements
FROM wastewater_load
GROUP BY ALL
HAVING count(gene_copies_rolling) = 0
