SELECT finished_no, match_id, match_date, league_code, home_team, away_team, result,
       home_form, away_form, home_goals_avg, away_goals_avg, home_conceded_avg, away_conceded_avg,
       home_advantage
FROM {{featured_matches}}
