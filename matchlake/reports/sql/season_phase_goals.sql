WITH dated AS (
    SELECT *,
           dense_rank() OVER (
               PARTITION BY league_code, competition, season
               ORDER BY date_trunc('week', timezone('UTC', match_date))
           ) AS week_no
    FROM {{finished_matches}}
    WHERE competition IS NOT NULL AND match_date IS NOT NULL AND season + total_goals IS NOT NULL
), phased AS (
    SELECT *,
           week_no <= ceil(max(week_no) OVER (PARTITION BY league_code, competition, season) / 2)
               AS early
    FROM dated
)
SELECT league_code, competition, season,
       max(week_no) AS n_weeks,
       count(*) FILTER (early) AS early_matches,
       count(*) FILTER (NOT early) AS late_matches,
       avg(total_goals) FILTER (early) AS early_avg_goals,
       avg(total_goals) FILTER (NOT early) AS late_avg_goals
FROM phased
GROUP BY league_code, competition, season
