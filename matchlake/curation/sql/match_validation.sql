SELECT snapshot_id, entry_no, league_code, match_id, reject_reason
FROM {{typed_matches of raw_texts}}
