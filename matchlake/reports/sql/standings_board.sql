SELECT scope, team, rank, crest_url, * EXCLUDE (scope, side, team, rank, crest_url)
FROM {{scoped_standings}} LEFT JOIN team_crests USING (team)
WHERE side = 'both'
