SELECT region, epiweek, family, share, new_cases, share * new_cases AS variant_cases,
       sum(share * new_cases) OVER (PARTITION BY region, family ORDER BY epiweek) AS cumulative_cases
FROM variant_over_time
JOIN weekly_sampling_fraction USING (region, epiweek)
