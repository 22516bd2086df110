SELECT league_code, coalesce(league_name, league_code) AS league_name,
       count(*) FILTER (season = 2024) AS season_2024,
       count(*) FILTER (season = 2025) AS season_2025
FROM (SELECT league_code FROM league_names UNION SELECT league_code FROM raw_matches)
LEFT JOIN league_names USING (league_code)
LEFT JOIN {{current_matches}} USING (league_code)
GROUP BY 1, 2
