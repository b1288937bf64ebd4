-- The sequences are worked out anew for every Sunday, from the rows that had arrived by then.
WITH records AS (
    SELECT DISTINCT sample_key, record_id, received_at, region, parsed.collection_date,
           region IS NOT NULL AND parsed.collection_date IS NOT NULL
               AND coalesce(host, '') NOT IN ('Environment', 'Environmental')
               AND (parsed.sample_id IN (SELECT sample_id FROM list_entries WHERE list_name = 'excluded')) IS NOT TRUE
               AS is_sound
    FROM screen_samples parsed
    JOIN sample_metadata USING (record_id)
),
calls AS (SELECT DISTINCT keyed.*, received_at FROM keyed_calls keyed JOIN lineage_calls USING (call_id)),
sundays AS (
    SELECT DISTINCT received_at::DATE + (7 - dayofweek(received_at))::INT AS as_of
    FROM (SELECT received_at FROM records UNION SELECT received_at FROM calls)
),
counts AS (
    SELECT region, collection_date - dayofweek(collection_date)::INT AS epiweek,
           coalesce(lookup_value, 'Other') AS family, as_of, count(*) AS n
    FROM (
        SELECT as_of, max(record_id) AS record_id
        FROM sundays, records
        WHERE received_at < as_of
        GROUP BY as_of, sample_key
    )
    JOIN records USING (record_id)
    JOIN (
        SELECT as_of, sample_key, arg_max_null(lineage, call_id) AS lineage
        FROM sundays, calls
        WHERE received_at < as_of
        GROUP BY ALL
    ) USING (as_of, sample_key)
    LEFT JOIN load_lookups ON file_name = 'voc.txt' AND lookup_key = lineage
    WHERE is_sound AND lineage NOT IN ('None', 'Unassigned')
    GROUP BY ALL
)
SELECT region, epiweek, family, as_of, coalesce(n, 0) AS sequences,
       sequences - lag(sequences, 1, 0) OVER (PARTITION BY region, epiweek, family ORDER BY as_of) AS delta
FROM (SELECT * FROM (SELECT DISTINCT region, epiweek, family FROM counts), sundays)
LEFT JOIN counts USING (region, epiweek, family, as_of)
QUALIFY delta <> 0
