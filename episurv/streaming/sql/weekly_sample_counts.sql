SELECT region, collection_date - dayofweek(collection_date)::INT AS epiweek,
       count(*) AS samples, count(zipcode) AS with_zip
FROM screen_samples
WHERE verdict = 'ok'
GROUP BY ALL
