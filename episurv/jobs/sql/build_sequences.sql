SELECT *
FROM (
    SELECT sample_id, collection_date, zipcode,
           collection_date - dayofweek(collection_date)::INT AS epiweek,
           (max(collection_date) OVER () - collection_date)::INT AS days_past,
           sequencer, provider, lineage, region
    FROM screen_samples
    JOIN attribute_samples USING (sample_id)
    LEFT JOIN (FROM keyed_calls QUALIFY call_id = max(call_id) OVER (PARTITION BY sample_key))
        USING (sample_key)
    WHERE verdict = 'ok'
)
WHERE lineage IS NULL OR lineage NOT IN ('None', 'Unassigned')
