SELECT row_id, region, if(lineage = 'Recombinants', 'Other recombinants', lineage) AS lineage, advantage,
       advantage_interval, row_number() OVER (PARTITION BY region ORDER BY row_id)::INT AS position
FROM growth_reports
WHERE feed = 'wastewater'
