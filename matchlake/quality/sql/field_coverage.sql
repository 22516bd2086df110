SELECT league_code, season,
       count(*) AS n_rows,
       count(*) - count(match_id) AS no_id,
       count(*) - count(match_date) AS no_date,
       count(*) - count(competition_code) AS no_code,
       count(*) FILTER (home_team IS NULL OR away_team IS NULL) AS no_team,
       count(*) - count(referee) AS no_referee,
       count(*) - count(venue) AS no_venue,
       count(*) FILTER (status = 'FINISHED' AND home_goals + away_goals IS NULL) AS finished_no_score,
       count(match_id) - count(DISTINCT match_id) AS surplus_rows
FROM curated_matches
GROUP BY league_code, season
