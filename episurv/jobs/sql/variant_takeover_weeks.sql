SELECT *, (first_week - min(first_week) OVER (PARTITION BY family))::INT AS delay_days
FROM (
    SELECT region, family, min(epiweek) FILTER (sequences > 0) AS first_week,
           min(epiweek) FILTER (2 * sequences > week_total) AS week50,
           min(epiweek) FILTER (100 * sequences > 99 * week_total) AS week99
    FROM (SELECT *, sum(sequences) OVER (PARTITION BY region, epiweek) AS week_total FROM variant_over_time)
    WHERE family <> 'Other'
    GROUP BY ALL
)
