SELECT league_code, home_team AS team,
       row_number() OVER (PARTITION BY league_code ORDER BY home_team) AS position
FROM {{finished_matches}}
WHERE home_team IS NOT NULL
GROUP BY league_code, home_team
