WITH patients AS (
    SELECT region, catchment AS site, epiweek, lineage
    FROM classified_sequences
    JOIN load_zip_directory ON zip = zipcode
),
grouped AS (
    SELECT region, site, epiweek, coalesce(group_key, 'Other') AS group_key, count(*) AS in_group
    FROM patients
    LEFT JOIN (SELECT group_key, unnest(members) AS lineage FROM load_lineage_groups WHERE group_key <> 'Other')
        USING (lineage)
    GROUP BY ALL
),
weekly AS (
    SELECT region, site, sample_date - dayofweek(sample_date)::INT AS epiweek, group_key,
           avg(prevalence) AS wastewater_pct
    FROM wastewater_prevalence
    GROUP BY ALL
)
SELECT weekly.*, coalesce(in_group, 0) AS clinical_count, coalesce(everyone, 0) AS clinical_total,
       100 * clinical_count / everyone AS clinical_pct
FROM weekly
LEFT JOIN grouped USING (region, site, epiweek, group_key)
LEFT JOIN (SELECT region, site, epiweek, count(*) AS everyone FROM patients GROUP BY ALL)
    USING (region, site, epiweek)
