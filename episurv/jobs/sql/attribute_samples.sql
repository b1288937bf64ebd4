WITH suppliers AS (
    SELECT sample_id, supplied_by
    FROM list_entries
    WHERE list_name = 'provider'
    QUALIFY entry_id = max(entry_id) OVER (PARTITION BY sample_id)
),
attributed AS (
    SELECT sample_id, coalesce(lookup_value, originating_lab) AS lab,
           CASE WHEN starts_with(sample_id, 'PHL-')
                  OR sample_id IN (SELECT sample_id FROM list_entries WHERE list_name = 'public_lab')
                    THEN 'Public Lab'
                WHEN authors = 'Contract Lab' THEN 'Contract Lab'
                WHEN lab = 'Campus Lab' THEN 'Campus Lab'
                ELSE 'Core Lab' END AS sequencer,
           if(lab = 'Campus Lab', supplied_by, lab) AS supplier
    FROM screen_samples
    JOIN (SELECT DISTINCT record_id, authors, originating_lab FROM sample_metadata) USING (record_id)
    LEFT JOIN suppliers USING (sample_id)
    LEFT JOIN load_lookups ON file_name = 'lab_aliases.txt' AND lookup_key = originating_lab
    WHERE verdict = 'ok'
)
SELECT sample_id, lab, sequencer, coalesce(lookup_value, supplier, sequencer) AS provider
FROM attributed
LEFT JOIN load_lookups ON file_name = 'provider_aliases.txt' AND lookup_key = supplier
