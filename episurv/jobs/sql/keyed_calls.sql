SELECT DISTINCT coalesce(nullif(regexp_extract(taxon, 'SEQ-([0-9]+)', 1), ''), taxon) AS sample_key,
       call_id, lineage
FROM lineage_calls
