SELECT snapshot_id, entry_no, league_code, run_date, landed_at, id, utc_date, status, matchday,
       home_team.id AS home_team_id,
       home_team.name AS home_team_name,
       home_team.short_name AS home_team_short_name,
       away_team.id AS away_team_id,
       away_team.name AS away_team_name,
       away_team.short_name AS away_team_short_name,
       score.winner AS score_winner,
       score.full_time.home AS score_full_time_home,
       score.full_time.away AS score_full_time_away,
       score.half_time.home AS score_half_time_home,
       score.half_time.away AS score_half_time_away,
       competition.id AS competition_id,
       competition.name AS competition_name,
       competition.code AS competition_code,
       season.id AS season_id,
       season.start_date AS season_start_date,
       season.end_date AS season_end_date,
       referees, venue
FROM raw_matches
