SELECT run_date,
       match_id, match_date, competition, competition_code, season, home_team, away_team,
       home_goals, away_goals, total_goals, result, status, referee, venue, league_code,
       strftime(run_date - 1, '%Y') AS year,
       strftime(run_date - 1, '%m') AS month,
       strftime(run_date - 1, '%d') AS day
FROM {{typed_matches of raw_texts}}
WHERE reject_reason IS NULL AND timezone('UTC', match_date)::DATE = run_date - 1
QUALIFY row_number() OVER (
    PARTITION BY run_date, match_id ORDER BY snapshot_id DESC, entry_no DESC
) = 1
