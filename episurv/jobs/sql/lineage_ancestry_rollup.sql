WITH seen AS (
    SELECT region, lineage AS name, count(*) AS n, min(collection_date) AS day FROM classified_sequences GROUP BY ALL
),
nodes AS (
    SELECT DISTINCT region, unnest([name[:i] FOR i IN range(1, len(name)) IF name[i + 1] = '.'] || [name]) AS lineage
    FROM seen
),
clades AS (
    SELECT region, lineage, sum(if(name = lineage, n, 0))::BIGINT AS sequences, sum(n)::BIGINT AS clade_sequences,
           min(day) AS first_date
    FROM nodes
    JOIN seen USING (region)
    WHERE name = lineage OR (lineage <> '' AND starts_with(name, lineage || '.'))
    GROUP BY ALL
)
SELECT region, lineage, nullif(regexp_extract(lineage, '(?s)^(.*)\.', 1), '') AS parent, sequences, clade_sequences,
       first_date, lookup_key AS listed_as, lookup_value AS family,
       coalesce(sequences > 0 AND lookup_key <> lineage, false) AS needs_listing
FROM clades
LEFT JOIN load_lookups ON file_name = 'voc.txt' AND starts_with(lineage || '.', lookup_key || '.')
QUALIFY row_number() OVER (PARTITION BY region, lineage ORDER BY len(lookup_key) DESC) = 1
