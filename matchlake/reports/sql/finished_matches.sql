-- The finished matches, numbered in time order.
SELECT *,
    row_number() OVER (
        ORDER BY match_date, match_id, competition, competition_code, season, home_team, away_team,
        home_goals, away_goals, total_goals, result, status, referee, venue, league_code
    ) AS finished_no
FROM curated_matches
WHERE status = 'FINISHED'
