WITH samples AS (
    SELECT sample_key, region, collection_date
    FROM classified_sequences
    JOIN (SELECT sample_id, sample_key FROM screen_samples WHERE verdict = 'ok') USING (sample_id)
),
arrivals AS (
    SELECT sample_key, 'submitted' AS event, received_at FROM screen_samples JOIN sample_metadata USING (record_id)
    UNION ALL
    SELECT sample_key, 'called', received_at
    FROM keyed_calls
    JOIN lineage_calls USING (call_id, lineage)
    WHERE lineage NOT IN ('None', 'Unassigned')
),
waits AS (
    SELECT region, collection_date, max(days) AS days
    FROM (
        SELECT sample_key, region, collection_date, event, min(received_at::DATE - collection_date) AS days
        FROM samples
        JOIN arrivals USING (sample_key)
        WHERE received_at >= collection_date
        GROUP BY ALL
    )
    GROUP BY sample_key, region, collection_date
)
SELECT region, date_trunc('month', collection_date)::DATE AS month_start, count(*) AS sequences,
       quantile_cont(days, 0.5) AS median_days, quantile_cont(days, 0.9) AS p90_days
FROM waits
GROUP BY ALL
