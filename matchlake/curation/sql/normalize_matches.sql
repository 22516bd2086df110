SELECT snapshot_id, entry_no,
       match_id, match_date, competition, competition_code, season, home_team, away_team,
       home_goals, away_goals, total_goals, result, status, referee, venue, league_code
FROM {{typed_matches of raw_texts}}
