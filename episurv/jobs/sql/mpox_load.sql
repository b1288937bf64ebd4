WITH windows AS (
    SELECT region, site,
           if(row_number() OVER (PARTITION BY region ORDER BY count(*) DESC, site) = 1, 11, 3) AS window_length
    FROM current_assays
    WHERE pathogen = 'mpox'
    GROUP BY region, site
),
daily AS (FROM current_assays JOIN windows USING (region, site) WHERE pathogen = 'mpox'),
numbered AS (
    SELECT *, window_length // 2 AS half, row_number() OVER (PARTITION BY region, site ORDER BY sample_date) AS place,
           count(*) OVER (PARTITION BY region, site) AS places
    FROM daily
    WHERE copies IS NOT NULL
),
terms AS (
    SELECT region, site, sample_date, half, place - centre AS read_at, step, centre + step AS place
    FROM (
        SELECT *, least(greatest(place, half + 1), places - half) AS centre,
               unnest(range(-half, half + 1)) AS step
        FROM numbered
        WHERE places > 2 * half
    )
),
smoothed AS (
    SELECT region, site, sample_date, sum(weight * copies) AS trend
    FROM terms
    LEFT JOIN (FROM smoothing_weights WHERE degree = 2) USING (half, read_at, step)
    LEFT JOIN (SELECT region, site, place, copies FROM numbered)
        USING (region, site, place)
    GROUP BY ALL
)
SELECT region, site, sample_date, copies, window_length, if(trend < 0, 0, trend) AS copies_rolling,
       coalesce(copies = 0, false) AS below_detection
FROM daily
LEFT JOIN smoothed USING (region, site, sample_date)
