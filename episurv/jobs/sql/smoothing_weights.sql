-- The weight of the value at `step` in a window's least-squares polynomial, read off at `read_at`.
SELECT width, degree, half, read_at, step,
       1 / width + read_at * step / sum(step ^ 2) OVER one_reading
       + CASE WHEN degree = 2
              THEN (read_at ^ 2 - spread) * (step ^ 2 - spread) / sum((step ^ 2 - spread) ^ 2) OVER one_reading
              ELSE 0 END AS weight
FROM (
    SELECT *, half * (half + 1) / 3 AS spread, unnest(range(-half, half + 1)) AS step
    FROM (
        SELECT *, 2 * half + 1 AS width, unnest(range(-half, half + 1)) AS read_at
        FROM (VALUES (1, 2), (3, 2), (5, 2), (10, 2), (10, 1)) AS windows(half, degree)
    )
)
WINDOW one_reading AS (PARTITION BY width, degree, read_at)
