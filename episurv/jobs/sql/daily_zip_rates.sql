SELECT region, updatedate - dayofweek(updatedate)::INT AS epiweek, new_cases / population * 100000 AS rate
FROM build_zip_cases
WHERE new_cases IS NOT NULL AND population > 0
