SELECT ['league_season', 'league', 'season', 'total'][1 + grouping(league_code, season)] AS level,
       league_code, season,
       count(*) AS n_matches,
       100 * avg((result = 'H')::INTEGER) AS home_win_pct,
       100 * avg((result = 'D')::INTEGER) AS draw_pct,
       100 * avg((result = 'A')::INTEGER) AS away_win_pct
FROM {{finished_matches}}
WHERE result IS NOT NULL
GROUP BY CUBE (league_code, season)
HAVING count(*) > 0
