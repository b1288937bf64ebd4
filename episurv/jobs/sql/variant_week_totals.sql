SELECT region, epiweek, family, sequences,
       sum(sequences) OVER (PARTITION BY region, epiweek)::BIGINT AS week_total, share
FROM variant_over_time
