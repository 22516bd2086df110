SELECT league_code, season::VARCHAR AS season, status,
       count(*)::VARCHAR AS n_matches,
       sum(total_goals)::VARCHAR AS goals,
       strftime(timezone('UTC', min(match_date)), '%Y-%m-%d') AS first_day,
       strftime(timezone('UTC', max(match_date)), '%Y-%m-%d') AS last_day
FROM curated_matches
GROUP BY 1, 2, 3
