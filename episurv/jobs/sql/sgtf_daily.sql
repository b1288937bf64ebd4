WITH daily AS (
    SELECT region, test_date, sgtf_all, sgtf_likely, sgtf_unlikely, total_positive,
           CASE WHEN sgtf_all IS NULL OR total_positive IS NULL THEN 0
                WHEN total_positive <> 0 THEN sgtf_all / total_positive
                WHEN sgtf_all = 0 THEN 0 END AS sgtf_share
    FROM sgtf_tests
    WHERE test_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY region, test_date ORDER BY row_id DESC) = 1
),
numbered AS (
    SELECT *, 3 AS half, row_number() OVER (PARTITION BY region ORDER BY test_date) AS place,
           count(*) OVER (PARTITION BY region) AS places
    FROM daily
    WHERE sgtf_share IS NOT NULL
),
terms AS (
    SELECT region, test_date, half, place - centre AS read_at, step, centre + step AS place
    FROM (
        SELECT *, least(greatest(place, half + 1), places - half) AS centre,
               unnest(range(-half, half + 1)) AS step
        FROM numbered
        WHERE places > 2 * half
    )
),
smoothed AS (
    SELECT region, test_date, sum(weight * sgtf_share) AS trend
    FROM terms
    LEFT JOIN (FROM smoothing_weights WHERE degree = 2) USING (half, read_at, step)
    LEFT JOIN (SELECT region, place, sgtf_share FROM numbered)
        USING (region, place)
    GROUP BY ALL
)
SELECT daily.*, trend AS share_smoothed, (test_date - min(test_date) OVER (PARTITION BY region) + 1)::INT AS ndays
FROM daily
LEFT JOIN smoothed USING (region, test_date)
