SELECT region, epiweek, count(*) AS zip_days, quantile_cont(rate, 0.025) AS rate_lower,
       quantile_cont(rate, 0.5) AS rate_median, quantile_cont(rate, 0.975) AS rate_upper
FROM daily_zip_rates
GROUP BY ALL
