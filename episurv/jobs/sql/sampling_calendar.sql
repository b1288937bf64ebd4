SELECT region, site, date, below_detection IS NOT NULL AS sampled, coalesce(below_detection, false) AS below_limit
FROM (
    SELECT region, site, first_day + unnest(range(last_day - first_day + 1))::INT AS date
    FROM (SELECT region, site, min(date) AS first_day, max(date) AS last_day FROM mpox_load_vs_cases GROUP BY ALL)
)
LEFT JOIN mpox_load_vs_cases USING (region, site, date)
