SELECT competition, season::VARCHAR AS season,
       timezone('UTC', date_trunc('week', timezone('UTC', match_date))) AS round_week,
       count(*) AS matches_in_round,
       sum(total_goals)::BIGINT AS goals_in_round,
       round(sum(total_goals) / count(*) * 100) / 100 AS avg_goals_per_match,
       max(total_goals) AS max_goals_in_match,
       min(total_goals) AS min_goals_in_match
FROM {{finished_matches}}
WHERE total_goals IS NOT NULL
GROUP BY 1, 2, 3
