WITH incoming AS (SELECT * FROM {{current_match_table}} WHERE season = 2024)
SELECT * FROM incoming
UNION ALL
SELECT * FROM curated_matches ANTI JOIN incoming USING (league_code, season)
