SELECT region, recency, provider, sequencer, zipcode, count(*) AS sequences, count(DISTINCT lineage) AS lineages
FROM (SELECT *, unnest(['7', '30', '183', '365', 'all']) AS recency FROM build_sequences)
WHERE recency = 'all' OR days_past <= try_cast(recency AS INT)
GROUP BY region, recency, CUBE (provider, sequencer, zipcode)
HAVING grouping(zipcode) = 1 OR zipcode IS NOT NULL
