SELECT competition_id, season, matchday,
       count(*) AS n_matches,
       sum(total_goals)::BIGINT AS goals,
       avg(total_goals) AS avg_goals,
       max(total_goals) AS max_goals,
       min(total_goals) AS min_goals,
       count(DISTINCT date_trunc('week', timezone('UTC', match_date))) AS n_weeks
FROM {{current_matches}}
WHERE status = 'FINISHED' AND total_goals + competition_id + season + matchday IS NOT NULL
GROUP BY competition_id, season, matchday
