SELECT * FROM build_cases WHERE days_past <= 183
