SELECT zip,
       CASE WHEN regexp_full_match(replace(total_population, ',', ''), ' *[0-9]{1,12} *')
            THEN replace(total_population, ',', '')::BIGINT END AS population,
       coalesce(replace(plant, ' ', ''), 'Other') AS catchment
FROM zip_areas
WHERE zip IS NOT NULL
QUALIFY area_id = max(area_id) OVER (PARTITION BY zip)
