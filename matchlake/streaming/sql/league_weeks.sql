SELECT league_code,
       timezone('UTC', date_trunc('week', timezone('UTC', match_date))) AS week_start,
       count(*) AS n_matches,
       sum(total_goals)::BIGINT AS goals,
       count(*) FILTER (result = 'H') AS home_wins,
       sum(total_goals) / count(*) AS avg_goals
FROM {{finished_matches}}
WHERE match_date IS NOT NULL AND total_goals IS NOT NULL
GROUP BY 1, 2
