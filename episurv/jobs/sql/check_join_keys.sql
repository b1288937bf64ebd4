SELECT side, join_key, count(*) AS record_count, max(id) AS newest_id
FROM (
    SELECT 'samples' AS side, sample_key AS join_key, record_id AS id FROM screen_samples
    UNION SELECT 'calls', sample_key, call_id FROM keyed_calls
    UNION SELECT 'zips', zip, area_id FROM zip_areas
)
WHERE join_key IS NOT NULL
GROUP BY side, join_key
HAVING count(*) > 1
