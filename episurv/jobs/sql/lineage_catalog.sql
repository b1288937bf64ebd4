SELECT *, row_number() OVER (
           PARTITION BY region ORDER BY list_position(['voc', 'voi', 'other'], section), lineage
       )::INT AS position
FROM (
    SELECT region, 'voc' AS section, lineage FROM classified_sequences WHERE voc_family IS NOT NULL
    UNION SELECT region, 'voi', lineage FROM classified_sequences WHERE voi_family IS NOT NULL
    UNION SELECT region, 'other', lineage FROM classified_sequences WHERE coalesce(voc_family, voi_family) IS NULL
)
