SELECT DISTINCT raw.*, verdict
FROM screen_samples
JOIN sample_metadata raw USING (record_id)
WHERE verdict <> 'ok'
