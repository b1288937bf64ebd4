WITH group_keys AS (SELECT group_key FROM load_lineage_groups UNION SELECT 'Other'),
sums AS (
    SELECT region, site, sample_date, group_key, sum(pct) AS pct
    FROM unpivot_wastewater_lineages
    JOIN load_lineage_groups ON group_key <> 'Other' AND list_contains(members, lineage)
    GROUP BY ALL
)
SELECT region, site, sample_date, group_key,
       CASE WHEN group_key = 'Other'
            THEN greatest(100 - coalesce(sum(pct) OVER (PARTITION BY region, site, sample_date), 0), 0)
            ELSE coalesce(pct, 0) END AS prevalence
FROM (SELECT *, unnest((SELECT list(group_key) FROM group_keys)) AS group_key FROM current_sheets)
LEFT JOIN sums USING (region, site, sample_date, group_key)
