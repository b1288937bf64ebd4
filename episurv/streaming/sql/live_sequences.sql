SELECT sample_id, region, collection_date, zipcode, epiweek, lineage FROM build_sequences
