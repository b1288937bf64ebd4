WITH detections AS (FROM unpivot_wastewater_lineages WHERE pct > 0),
periods AS (
    SELECT region, max(sample_date) AS newest,
           newest - unnest(generate_series(0, newest - min(sample_date), 56))::INT AS last_date
    FROM detections
    GROUP BY region
)
SELECT region, lineage, last_date, last_date = newest AS is_current, count(DISTINCT sample_date) AS detection_days
FROM detections
JOIN periods USING (region)
WHERE sample_date BETWEEN last_date - 111 AND last_date
GROUP BY ALL
