SELECT *, row_number() OVER (PARTITION BY region ORDER BY sequences DESC, lineage)::INT AS position
FROM (
    SELECT region, lineage, count(*) AS sequences,
           CASE WHEN voi_family IS NOT NULL THEN 'voi'
                WHEN voc_family IS NOT NULL THEN 'voc'
                ELSE 'other' END AS lineage_class
    FROM classified_sequences
    GROUP BY ALL
)
