SELECT date_trunc('month', collection_date)::DATE AS month_start, lineage,
       sum(count(*)) OVER (PARTITION BY month_start)::BIGINT AS month_total, count(*) AS sequences
FROM classified_sequences
GROUP BY month_start, lineage
