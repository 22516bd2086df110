SELECT response_id, season AS found_season, league_code, requested_season, season_sent,
       count(*) AS mismatched, n_entries AS entries
FROM {{entry_matches of answered_calls}}
WHERE season <> requested_season
GROUP BY ALL
