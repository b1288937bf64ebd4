SELECT *, new_sequences / nullif(new_cases, 0) AS fraction
FROM (
    SELECT region, date - dayofweek(date)::INT AS epiweek, sum(new_cases) AS new_cases,
           sum(new_sequences)::BIGINT AS new_sequences
    FROM seqs_per_case
    GROUP BY ALL
)
WHERE new_sequences > 0
