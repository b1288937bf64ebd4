WITH leaders AS (
    SELECT region, lineage, row_number() OVER (PARTITION BY region ORDER BY count(*) DESC, lineage) AS slot
    FROM classified_sequences
    WHERE starts_with(voc_family, 'Onyx')
    GROUP BY region, lineage
    QUALIFY slot <= 5
),
slotted AS (
    SELECT region, epiweek, sample_id, coalesce(slot, if(starts_with(voc_family, 'Onyx'), 6, 7)) AS slot
    FROM classified_sequences
    LEFT JOIN leaders USING (region, lineage)
),
bands AS (
    SELECT *, row_number() OVER (PARTITION BY region ORDER BY slot)::INT AS position
    FROM (
        SELECT region, slot, lineage AS label FROM leaders
        UNION SELECT region, 6, 'Other Onyx lineages' FROM slotted
        UNION SELECT region, 7, 'Other' FROM slotted
    )
)
SELECT region, epiweek, position, label, count(sample_id) AS sequences, count(sample_id) / week_total AS share
FROM (SELECT region, epiweek, count(*) AS week_total FROM slotted GROUP BY ALL)
JOIN bands USING (region)
LEFT JOIN slotted USING (region, epiweek, slot)
GROUP BY region, epiweek, position, label, week_total
