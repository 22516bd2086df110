-- The match fields of the nested raw rows, as text.
SELECT snapshot_id, entry_no, league_code, run_date, landed_at, matchday, status, venue,
       r.competition.id AS competition_id,
       id::VARCHAR AS match_id,
       utc_date AS match_date,
       r.competition.name AS competition,
       r.competition.code AS competition_code,
       r.season.start_date AS season,
       r.home_team.name AS home_team,
       r.away_team.name AS away_team,
       score.full_time.home AS home_goals,
       score.full_time.away AS away_goals,
       referees[1].name AS referee
FROM raw_matches AS r
