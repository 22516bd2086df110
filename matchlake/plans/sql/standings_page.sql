-- The dashboard's standings page for PL.
SELECT scope AS league_code, coalesce(league_name, scope) AS league_name, side, team, rank, crest_url,
       played, won, drawn, lost, tables.goals_for, goals_against, goal_diff, points,
       goals_for_per_90, goals_against_per_90, goal_diff_per_90, attack_rank
FROM {{scoped_standings}} AS tables
JOIN {{standings_per_90}} USING (scope, side, team, played, points)
LEFT JOIN {{top_attacks}} USING (scope, side, team)
LEFT JOIN team_crests USING (team)
LEFT JOIN league_names ON league_names.league_code = scope
WHERE scope = 'PL'
