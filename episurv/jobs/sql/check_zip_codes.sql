SELECT DISTINCT record_id, screened.sample_id, region, raw.zipcode AS raw_zipcode
FROM screen_samples screened
JOIN sample_metadata raw USING (record_id)
WHERE verdict = 'ok' AND screened.zipcode IS NULL
  AND trim(split_part(split_part(raw.zipcode, '-', 1), ':', 1), ' ') NOT IN ('', 'nan')
