SELECT scope,
       isoyear(timezone('UTC', match_date))::INTEGER AS iso_year,
       week(timezone('UTC', match_date))::INTEGER AS iso_week,
       strftime(timezone('UTC', match_date), '%G-W%V') AS label,
       count(total_goals) AS n_matches,
       sum(total_goals) / count(total_goals) AS avg_goals
FROM {{both_scopes of finished_matches}}
WHERE match_date IS NOT NULL
GROUP BY 1, 2, 3, 4
