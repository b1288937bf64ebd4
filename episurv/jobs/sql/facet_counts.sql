SELECT *, row_number() OVER (PARTITION BY region, facet ORDER BY label)::INT AS position
FROM (
    SELECT region, facet, facet_value, count(*) AS sequences, facet_value || ' (' || count(*) || ')' AS label
    FROM (
        SELECT region, 'provider' AS facet, provider AS facet_value
        FROM build_sequences
        WHERE days_past <= 183 AND sequencer = 'Core Lab'
        UNION ALL
        SELECT region, 'sequencer', sequencer FROM build_sequences WHERE days_past <= 183 AND provider = 'Public Lab'
    )
    GROUP BY region, facet, facet_value
)
