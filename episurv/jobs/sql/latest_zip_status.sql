-- max_by passes over rows whose value is null.
SELECT region, ziptext, max(updatedate) AS updatedate, max_by(new_cases, updatedate) AS new_cases,
       max_by(case_count, updatedate) AS case_count, max_by(population, updatedate) AS population,
       max_by(catchment, updatedate) AS catchment,
       row_number() OVER (PARTITION BY region ORDER BY ziptext)::INT AS position
FROM build_zip_cases
GROUP BY region, ziptext
