WITH defined AS (FROM lineage_groups QUALIFY entry_id = max(entry_id) OVER (PARTITION BY config, group_key))
SELECT config, 'Other' AS group_key, 'no_other' AS problem, '' AS detail
FROM defined
WHERE config NOT IN (SELECT config FROM defined WHERE group_key = 'Other')
UNION
SELECT config, group_key, 'no_name', '' FROM defined WHERE display_name IS NULL
UNION
SELECT config, group_key, 'no_members', '' FROM defined WHERE group_key <> 'Other' AND coalesce(len(members), 0) = 0
UNION
SELECT config, group_key, 'no_color_or_parent', '' FROM defined WHERE color IS NULL AND parent IS NULL
UNION
SELECT config, group_key, 'unknown_parent', parent
FROM defined child
WHERE parent NOT IN (SELECT group_key FROM defined WHERE config = child.config)
UNION
SELECT config, group_key, 'unknown_member', lineage
FROM (SELECT config, group_key, unnest(members) AS lineage FROM defined WHERE group_key <> 'Other')
ANTI JOIN (SELECT unnest(shares, recursive := true) FROM wastewater_lineages) USING (lineage)
WHERE lineage IS NOT NULL
