WITH daily AS (
    SELECT region, catchment, updatedate AS date, coalesce(sum(new_cases), 0) AS reported_cases,
           coalesce(sum(population), 0)::BIGINT AS population
    FROM build_zip_cases
    GROUP BY ALL
),
numbered AS (
    SELECT *, 10 AS half, row_number() OVER (PARTITION BY region, catchment ORDER BY date) AS place,
           count(*) OVER (PARTITION BY region, catchment) AS places
    FROM daily
    WHERE reported_cases IS NOT NULL
),
terms AS (
    SELECT region, catchment, date, half, place - centre AS read_at, step, centre + step AS place
    FROM (
        SELECT *, least(greatest(place, half + 1), places - half) AS centre,
               unnest(range(-half, half + 1)) AS step
        FROM numbered
        WHERE places > 2 * half
    )
),
smoothed AS (
    SELECT region, catchment, date, sum(weight * reported_cases) AS trend
    FROM terms
    LEFT JOIN (FROM smoothing_weights WHERE degree = 2) USING (half, read_at, step)
    LEFT JOIN (SELECT region, catchment, place, reported_cases FROM numbered)
        USING (region, catchment, place)
    GROUP BY ALL
)
SELECT daily.*, if(trend < 0, 0, trend) AS cases_rolling, cases_rolling / nullif(population, 0) AS case_rate
FROM daily
LEFT JOIN smoothed USING (region, catchment, date)
