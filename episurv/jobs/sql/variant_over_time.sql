WITH labelled AS (SELECT region, epiweek, sample_id, coalesce(voc_family, 'Other') AS family FROM classified_sequences),
families AS (
    SELECT region, family,
           row_number() OVER (PARTITION BY region ORDER BY family = 'Other', count(*) DESC, family)::INT AS position
    FROM (SELECT region, family FROM labelled UNION ALL SELECT region, 'Other' FROM labelled)
    GROUP BY region, family
)
SELECT region, epiweek, family, count(sample_id) AS sequences, count(sample_id) / week_total AS share, position
FROM (SELECT region, epiweek, count(*) AS week_total FROM labelled GROUP BY ALL)
JOIN families USING (region)
LEFT JOIN labelled USING (region, epiweek, family)
GROUP BY region, epiweek, family, week_total, position
