SELECT team,
       list_sort(list(DISTINCT league_code)) AS leagues,
       min(season) AS first_season,
       max(season) AS last_season,
       bool_or(side = 'home') AS has_home_match,
       crest_url
FROM {{both_sides of finished_matches}} LEFT JOIN team_crests USING (team)
WHERE team IS NOT NULL
GROUP BY team, crest_url
