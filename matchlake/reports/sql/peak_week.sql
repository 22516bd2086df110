SELECT *
FROM {{weekly_goals}}
WHERE n_matches > 0
QUALIFY row_number() OVER (PARTITION BY scope ORDER BY avg_goals DESC, iso_year, iso_week) = 1
