SELECT ['region_month', 'region', 'month', 'all'][grouping(region, month_start) + 1] AS grain, region, month_start,
       count(*) AS sequences, count(DISTINCT lineage) AS lineages, count(DISTINCT zipcode) AS zips
FROM (SELECT *, date_trunc('month', collection_date)::DATE AS month_start FROM build_sequences)
GROUP BY CUBE (region, month_start)
