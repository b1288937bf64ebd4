WITH parsed AS (
    SELECT record_id, sample_id, host,
           coalesce(nullif(regexp_extract(sample_id, 'SEQ-([0-9]+)', 1), ''), sample_id) AS sample_key,
           CASE WHEN starts_with(location, 'Veloria/') THEN nullif(split_part(location, '/', 3), '') END AS region,
           CASE WHEN regexp_full_match(collection_date, '[2-9][0-9]{3}-[0-9]{1,2}-[0-9]{1,2}')
                THEN try_cast(collection_date AS DATE) END AS collection_date,
           CASE WHEN regexp_full_match(zip_head, '[0-9]+(\.0)?') THEN split_part(zip_head, '.', 1) END AS zipcode
    FROM (
        SELECT DISTINCT *, trim(split_part(split_part(zipcode, '-', 1), ':', 1), ' ') AS zip_head
        FROM sample_metadata
    )
)
SELECT record_id, sample_id, sample_key, region, collection_date, zipcode,
       CASE WHEN sample_id IS NULL THEN 'no_id'
            WHEN record_id < max(record_id) OVER (PARTITION BY sample_key) THEN 'superseded'
            WHEN sample_id IN (SELECT sample_id FROM list_entries WHERE list_name = 'excluded') THEN 'excluded'
            WHEN region IS NULL THEN 'location'
            WHEN collection_date IS NULL THEN 'date'
            WHEN host IN ('Environment', 'Environmental') THEN 'host'
            ELSE 'ok' END AS verdict
FROM parsed
