-- The forecasts that each month could make, without their fitted values, and what was sequenced around their target.
-- The sequences are worked out anew for every month, from the rows that had arrived by then.
WITH records AS (
    SELECT DISTINCT sample_key, record_id, received_at, region, parsed.collection_date,
           region IS NOT NULL AND parsed.collection_date IS NOT NULL
               AND coalesce(host, '') NOT IN ('Environment', 'Environmental')
               AND (parsed.sample_id IN (SELECT sample_id FROM list_entries WHERE list_name = 'excluded')) IS NOT TRUE
               AS is_sound
    FROM screen_samples parsed
    JOIN sample_metadata USING (record_id)
    WHERE sample_key IS NOT NULL
),
calls AS (SELECT DISTINCT keyed.*, received_at FROM keyed_calls keyed JOIN lineage_calls USING (call_id)),
months AS (
    SELECT unnest(generate_series(date_trunc('month', min(received_at)), max(received_at), INTERVAL 1 MONTH))::DATE
               AS as_of
    FROM sample_metadata
),
known AS (
    SELECT as_of, region, lineage, collection_date, max(collection_date) OVER (PARTITION BY as_of) AS newest_date
    FROM (
        SELECT as_of, max(record_id) AS record_id
        FROM months, records
        WHERE received_at < as_of
        GROUP BY as_of, sample_key
    )
    JOIN records USING (record_id)
    LEFT JOIN (
        SELECT as_of, sample_key, arg_max_null(lineage, call_id) AS lineage
        FROM months, calls
        WHERE received_at < as_of
        GROUP BY ALL
    ) USING (as_of, sample_key)
    WHERE is_sound
),
rivals AS (
    SELECT as_of, region, lineage, newest_date + 21 AS target_date, count(*) AS total_count,
           min(collection_date) FILTER (newest_date - collection_date <= 112) AS earliest,
           max(collection_date) FILTER (newest_date - collection_date <= 112) AS latest
    FROM known
    WHERE lineage NOT IN ('None', 'Unassigned')
    GROUP BY ALL
),
forecasts AS (
    SELECT as_of, region, own.lineage, own.target_date
    FROM rivals own
    JOIN rivals other USING (as_of, region)
    WHERE own.total_count > 5 AND other.lineage <> own.lineage
    GROUP BY as_of, region, own.lineage, own.target_date, own.earliest, own.latest
    HAVING own.earliest < max(other.latest) AND own.latest > min(other.earliest)
)
SELECT forecasts.*, count(*) FILTER (later.lineage = forecasts.lineage) AS later_count,
       count(later.lineage) AS later_total
FROM forecasts
LEFT JOIN build_sequences later ON later.region = forecasts.region AND abs(collection_date - target_date) <= 3
GROUP BY ALL
