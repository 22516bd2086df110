SELECT object_key, league_code, verdict, coalesce(len(entries), 0) AS entries, n_bytes
FROM {{judged_files}}
