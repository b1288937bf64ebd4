SELECT region, kind, label, count(*) AS total, count(*) FILTER (days_past < 30) AS last_month
FROM (
    SELECT region, 'all' AS kind, 'Sequences' AS label, days_past FROM build_sequences
    UNION ALL
    SELECT region, 'voc', voc_family, days_past FROM classified_sequences WHERE voc_family IS NOT NULL
)
GROUP BY ALL
