WITH levels AS (
    SELECT region, updatedate::DATE AS day, max_by(case_count, object_id) FILTER (isfinite(case_count)) AS level
    FROM case_reports
    WHERE pathogen = 'mpox' AND updatedate IS NOT NULL
    GROUP BY ALL
),
weeks AS (
    SELECT region, day - dayofweek(day)::INT AS sunday, sum(if(rise > 0, rise, 0)) AS weekly
    FROM (SELECT *, level - lag(level) OVER (PARTITION BY region ORDER BY day) AS rise FROM levels)
    GROUP BY ALL
),
calendar AS (
    SELECT region, first_day + unnest(range(last_day - first_day + 1))::INT AS date
    FROM (SELECT region, min(sunday) AS first_day, max(sunday) AS last_day FROM weeks GROUP BY ALL)
),
daily AS (
    SELECT region, date, coalesce(weekly, 0) / 7 AS cases
    FROM (SELECT *, date + (7 - dayofweek(date)::INT) % 7 AS sunday FROM calendar)
    LEFT JOIN weeks USING (region, sunday)
),
numbered AS (
    SELECT *, 5 AS half, row_number() OVER (PARTITION BY region ORDER BY date) AS place,
           count(*) OVER (PARTITION BY region) AS places
    FROM daily
    WHERE cases IS NOT NULL
),
terms AS (
    SELECT region, date, half, place - centre AS read_at, step, centre + step AS place
    FROM (
        SELECT *, least(greatest(place, half + 1), places - half) AS centre,
               unnest(range(-half, half + 1)) AS step
        FROM numbered
        WHERE places > 2 * half
    )
),
smoothed AS (
    SELECT region, date, sum(weight * cases) AS trend
    FROM terms
    LEFT JOIN (FROM smoothing_weights WHERE degree = 2) USING (half, read_at, step)
    LEFT JOIN (SELECT region, place, cases FROM numbered)
        USING (region, place)
    GROUP BY ALL
)
SELECT region, date, cases, if(trend < 0, 0, trend) AS cases_rolling
FROM daily
LEFT JOIN smoothed USING (region, date)
