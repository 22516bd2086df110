WITH shares AS (
    SELECT competition,
           count(*) AS total_matches,
           count(*) FILTER (result = 'H') AS home_wins,
           count(*) FILTER (result = 'A') AS away_wins,
           count(*) FILTER (result = 'D') AS draws,
           round(100 * home_wins / total_matches * 10) / 10 AS home_win_pct,
           round(100 * away_wins / total_matches * 10) / 10 AS away_win_pct,
           round(100 * draws / total_matches * 10) / 10 AS draw_pct
    FROM {{finished_matches}}
    WHERE result IS NOT NULL
    GROUP BY competition
)
SELECT *, row_number() OVER (ORDER BY home_win_pct DESC, competition NULLS LAST) AS rank FROM shares
