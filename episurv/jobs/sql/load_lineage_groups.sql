SELECT group_key, display_name, parent, list_sort(list_distinct(coalesce(members, []))) AS members,
       row_number() OVER (ORDER BY first_entry)::INT AS position
FROM (
    SELECT *, min(entry_id) OVER (PARTITION BY group_key) AS first_entry
    FROM lineage_groups
    WHERE config = if(EXISTS (FROM lineage_groups WHERE config = 'primary'), 'primary', 'fallback')
    QUALIFY entry_id = max(entry_id) OVER (PARTITION BY group_key)
)
