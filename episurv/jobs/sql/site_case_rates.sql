SELECT region, catchment AS site, date, cases_rolling, case_rate FROM catchment_case_rate WHERE case_rate IS NOT NULL
