SELECT response_id, entry_no, league_code, requested_season, run_date, match_id, status,
       entry::VARCHAR AS payload
FROM {{entry_matches of answered_calls}}
