SELECT epiweek, lineage, count(sample_id) AS sequences, count(sample_id) / week_total AS share
FROM (
    SELECT epiweek, week_total, unnest((SELECT list(DISTINCT lineage) FROM classified_sequences)) AS lineage
    FROM (SELECT epiweek, count(*) AS week_total FROM classified_sequences GROUP BY ALL)
)
LEFT JOIN classified_sequences USING (epiweek, lineage)
GROUP BY epiweek, lineage, week_total
