SELECT league_code, home_goals, away_goals, count(*) AS n_matches, max(match_date) AS last_seen
FROM {{finished_matches}}
WHERE home_goals IS NOT NULL AND away_goals IS NOT NULL
GROUP BY league_code, home_goals, away_goals
