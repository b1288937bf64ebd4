SELECT *, total_positive - sgtf_likely - sgtf_unlikely AS remainder,
       sgtf_all / nullif(total_positive, 0) AS sgtf_share
FROM (
    SELECT region, test_date - dayofweek(test_date)::INT AS epiweek,
           sum(coalesce(COLUMNS(['sgtf_all', 'sgtf_likely', 'sgtf_unlikely', 'total_positive']), 0))::BIGINT
    FROM sgtf_daily
    GROUP BY ALL
)
