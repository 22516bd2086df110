SELECT object_key, entry_no, league_code, run_date, match_id, status, entry::VARCHAR AS payload
FROM {{entry_matches of judged_files}}
