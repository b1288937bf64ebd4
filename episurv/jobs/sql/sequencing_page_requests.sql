WITH commonest AS (
    SELECT region,
           first(provider ORDER BY of_provider DESC, provider) AS provider,
           first(zipcode ORDER BY zipcode IS NULL, of_zip DESC, zipcode) AS zipcode
    FROM (
        SELECT *, count(*) OVER (PARTITION BY region, provider) AS of_provider,
               count(*) OVER (PARTITION BY region, zipcode) AS of_zip
        FROM build_sequences
    )
    GROUP BY region
),
asked (region, request, window_days, wanted_provider, wanted_sequencer, wanted_zip) AS (
    SELECT region, 'recent', 30, NULL::TEXT, NULL::TEXT, NULL::TEXT FROM commonest
    UNION ALL SELECT region, 'provider', 365, provider, NULL, NULL FROM commonest
    UNION ALL SELECT region, 'zip', NULL, NULL, 'Core Lab', zipcode FROM commonest
),
recent AS (
    SELECT *, wanted_provider IS NULL OR provider = wanted_provider AS by_provider,
           wanted_sequencer IS NULL OR sequencer = wanted_sequencer AS by_sequencer,
           wanted_zip IS NULL OR zipcode = wanted_zip AS in_zip
    FROM build_sequences JOIN asked USING (region)
    WHERE window_days IS NULL OR days_past <= window_days
),
kept AS (FROM recent WHERE by_provider AND by_sequencer AND in_zip),
recent_cases AS (FROM build_cases JOIN asked USING (region) WHERE window_days IS NULL OR days_past <= window_days),
labelled AS (
    SELECT region, request, epiweek, sample_id, coalesce(lookup_value, 'Other') AS family
    FROM kept LEFT JOIN load_lookups ON file_name = 'voc.txt' AND lookup_key = lineage
    WHERE lineage IS NOT NULL
),
totals AS (
    SELECT region, request, date, sequenced,
           max(coalesce(reported, 0)) OVER (PARTITION BY region, request ORDER BY date) AS cases
    FROM (
        SELECT region, request, updatedate AS date, sum(case_count) AS reported
        FROM recent_cases
        WHERE wanted_zip IS NULL OR ziptext = wanted_zip
        GROUP BY ALL
    )
    FULL JOIN (SELECT region, request, collection_date AS date, count(*) AS sequenced FROM kept GROUP BY ALL)
        USING (region, request, date)
)
SELECT region, request, 'lineage_counts' AS panel, lineage AS label, NULL::DATE AS epiweek, count(*) AS sequences,
       NULL::DOUBLE AS ratio
FROM kept
WHERE lineage IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT region, request, 'variant_over_time', family, epiweek, count(sample_id), count(sample_id) / week_total
FROM (SELECT region, request, epiweek, count(*) AS week_total FROM labelled GROUP BY ALL)
JOIN (SELECT region, request, family FROM labelled UNION SELECT region, request, 'Other' FROM labelled)
    USING (region, request)
LEFT JOIN labelled USING (region, request, epiweek, family)
GROUP BY region, request, epiweek, family, week_total
UNION ALL
SELECT region, request, 'weekly_sampling_fraction', '', date - dayofweek(date)::INT, sum(sequenced)::BIGINT,
       sum(sequenced) / sum(rise) FILTER (rise >= 0.001)
FROM (SELECT *, cases - lag(cases) OVER (PARTITION BY region, request ORDER BY date) AS rise FROM totals)
GROUP BY ALL
HAVING sum(sequenced) > 0
UNION ALL
SELECT region, request, 'zip_summary', ziptext, NULL, coalesce(sequenced, 0),
       if(sequenced IS NULL, 0, sequenced / nullif(latest, 0))
FROM (
    SELECT region, request, ziptext, arg_max(case_count, updatedate) AS latest
    FROM recent_cases
    WHERE grain = 'zip'
    GROUP BY ALL
)
LEFT JOIN (
    SELECT region, request, zipcode AS ziptext, count(*) AS sequenced
    FROM recent
    WHERE by_provider AND by_sequencer
    GROUP BY ALL
) USING (region, request, ziptext)
UNION ALL
SELECT region, request, 'providers', provider, NULL, count(*), NULL FROM recent WHERE by_sequencer AND in_zip
GROUP BY region, request, provider
UNION ALL
SELECT region, request, 'sequencers', sequencer, NULL, count(*), NULL FROM recent WHERE by_provider AND in_zip
GROUP BY region, request, sequencer
