WITH stored AS {{latest_team_form}}
SELECT DISTINCT request_id, home_team, away_team,
       h.form AS home_form, a.form AS away_form,
       h.goals_avg AS home_goals_avg, a.goals_avg AS away_goals_avg,
       h.conceded_avg AS home_conceded_avg, a.conceded_avg AS away_conceded_avg,
       1 AS home_advantage
FROM fixture_requests
JOIN stored AS h ON h.team = home_team AND h.side = 'home'
JOIN stored AS a ON a.team = away_team AND a.side = 'away'
