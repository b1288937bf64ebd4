SELECT table_name, count(DISTINCT sample_key) AS samples, max(id) AS newest_id
FROM (
    SELECT 'records' AS table_name, sample_key, record_id AS id FROM screen_samples
    UNION ALL
    SELECT 'calls', sample_key, call_id FROM keyed_calls
)
WHERE sample_key IS NOT NULL
GROUP BY table_name
