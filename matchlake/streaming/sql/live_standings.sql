SELECT * FROM {{table_rows of season_appearances of current_matches}}
