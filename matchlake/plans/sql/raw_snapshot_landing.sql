SELECT league_code, competition_id, requested_season, run_date, response_id,
       count(*) AS entries,
       count(*) FILTER (status = 'FINISHED') AS finished,
       format('league_code={}/requested_season={}/run_date={}', league_code, requested_season, run_date)
           AS location
FROM {{entry_matches of landed_snapshots}}
GROUP BY league_code, competition_id, requested_season, run_date, response_id
