WITH numbered AS (
    SELECT *, 10 AS half, row_number() OVER (PARTITION BY region, site, group_key ORDER BY sample_date) AS place,
           count(*) OVER (PARTITION BY region, site, group_key) AS places
    FROM wastewater_prevalence
    WHERE prevalence IS NOT NULL
),
terms AS (
    SELECT region, site, group_key, sample_date, half, place - centre AS read_at, step, centre + step AS place
    FROM (
        SELECT *, least(greatest(place, half + 1), places - half) AS centre,
               unnest(range(-half, half + 1)) AS step
        FROM numbered
        WHERE places > 2 * half
    )
),
smoothed AS (
    SELECT region, site, group_key, sample_date, sum(weight * prevalence) AS trend
    FROM terms
    LEFT JOIN (FROM smoothing_weights WHERE degree = 1) USING (half, read_at, step)
    LEFT JOIN (SELECT region, site, group_key, place, prevalence FROM numbered)
        USING (region, site, group_key, place)
    GROUP BY ALL
)
SELECT region, site, sample_date, group_key,
       floored / nullif(sum(floored) OVER (PARTITION BY region, site, sample_date), 0) * 100 AS prevalence
FROM wastewater_prevalence
LEFT JOIN (SELECT *, greatest(trend, 0) AS floored FROM smoothed) USING (region, site, sample_date, group_key)
