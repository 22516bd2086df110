SELECT DISTINCT league_code, referee,
       count(*) OVER official AS n_matches,
       100 * avg((result = 'H')::INTEGER) OVER official AS home_win_pct,
       avg(total_goals) OVER official AS avg_goals,
       100 * avg((result = 'H')::INTEGER) OVER league AS league_home_win_pct,
       avg(total_goals) OVER league AS league_avg_goals
FROM {{finished_matches}}
WHERE result IS NOT NULL
WINDOW official AS (PARTITION BY league_code, referee), league AS (PARTITION BY league_code)
QUALIFY referee IS NOT NULL
