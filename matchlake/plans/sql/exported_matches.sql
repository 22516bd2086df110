SELECT match_id, match_date, competition, competition_code, season, home_team, away_team,
       home_goals, away_goals, total_goals, result, status, referee, venue, league_code
FROM {{entry_matches of judged_files}}
WHERE reject_reason IS NULL
QUALIFY row_number() OVER (
    PARTITION BY match_id ORDER BY run_date DESC NULLS LAST, object_key DESC, entry_no DESC
) = 1
