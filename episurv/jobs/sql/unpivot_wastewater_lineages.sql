SELECT *, pct / nullif(sum(pct) OVER (PARTITION BY region, site, sample_date), 0) AS share
FROM (
    SELECT region, site, sample_date, lineage, sum(pct) AS pct
    FROM (SELECT region, site, sample_date, unnest(shares, recursive := true) FROM current_sheets)
    WHERE lineage IS NOT NULL AND isfinite(pct)
    GROUP BY ALL
)
