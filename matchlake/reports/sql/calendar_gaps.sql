WITH weeks AS (
    SELECT DISTINCT league_code, competition, season,
           CAST(date_trunc('week', timezone('UTC', match_date)) AS DATE) AS monday
    FROM {{finished_matches}}
    WHERE competition IS NOT NULL AND season IS NOT NULL AND match_date IS NOT NULL
)
SELECT league_code, competition, season,
       lag(monday) OVER calendar + 7 AS first_week,
       monday - 7 AS last_week,
       (monday - lag(monday) OVER calendar) // 7 - 1 AS n_weeks
FROM weeks
WINDOW calendar AS (PARTITION BY league_code, competition, season ORDER BY monday)
QUALIFY n_weeks > 0
