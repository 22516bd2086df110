WITH hosts AS (
    SELECT DISTINCT league_code, competition, season, home_team FROM {{finished_matches}}
)
SELECT league_code, competition, season, h.home_team, a.home_team AS away_team
FROM hosts AS h JOIN hosts AS a USING (league_code, competition, season)
WHERE h.home_team <> a.home_team
