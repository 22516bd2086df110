SELECT match_id, match_date, league_code, season, side, team, opponent, goals_for, goals_against,
       outcome, points
FROM {{both_sides of finished_matches}}
