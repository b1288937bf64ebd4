SELECT *, CASE WHEN first_in_patient >= monitored_since
               THEN (first_in_patient - first_in_wastewater)::INT END AS lead_days
FROM (
    SELECT region, lineage, min(sample_date) AS first_in_wastewater
    FROM unpivot_wastewater_lineages
    WHERE pct > 0
    GROUP BY ALL
)
LEFT JOIN (SELECT region, lineage, min(collection_date) AS first_in_patient FROM build_sequences GROUP BY ALL)
    USING (region, lineage)
JOIN (SELECT region, min(sample_date) AS monitored_since FROM wastewater_lineages GROUP BY ALL) USING (region)
