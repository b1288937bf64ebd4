SELECT region, site, date, copies, copies_rolling, below_detection, cases_rolling
FROM (SELECT *, sample_date AS date FROM mpox_load)
FULL JOIN (FROM (SELECT DISTINCT region, site FROM mpox_load) JOIN mpox_cases USING (region))
    USING (region, site, date)
