SELECT region, site, sample_date,
       coalesce(len([1 FOR well IN ct_replicates IF regexp_full_match(well, ' *[0-9]+(\.[0-9]+)? *')]), 0)::INT
           AS detected_wells,
       ct, ct_filled, ct_trailing
FROM ct_daily_means
JOIN current_assays USING (region, site, sample_date)
WHERE pathogen = 'hepatitis'
