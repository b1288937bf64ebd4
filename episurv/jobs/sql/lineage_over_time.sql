SELECT region, epiweek, count(*) FILTER (lineage = 'ONA.1') AS focus_count,
       count(*) FILTER (lineage <> 'ONA.1') AS rest_count,
       focus_count / count(*) AS focus_share, rest_count / count(*) AS rest_share
FROM classified_sequences
GROUP BY region, epiweek
