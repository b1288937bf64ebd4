SELECT 'zip' AS grain, * FROM build_zip_cases
UNION ALL BY NAME
SELECT 'state' AS grain, * FROM build_state_cases
