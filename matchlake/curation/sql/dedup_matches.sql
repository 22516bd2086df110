SELECT match_id, match_date, competition, competition_code, season, home_team, away_team,
       home_goals, away_goals, total_goals, result, status, referee, venue, league_code,
       run_date, snapshot_id, entry_no,
       CASE WHEN match_id IS NULL THEN 1 ELSE count(*) OVER (PARTITION BY match_id) END AS sightings
FROM {{typed_matches of raw_texts}}
QUALIFY match_id IS NULL OR row_number() OVER (
    PARTITION BY match_id ORDER BY run_date DESC, snapshot_id DESC, entry_no DESC
) = 1
