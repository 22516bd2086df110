SELECT coalesce(league_code, 'All') AS scope,
       count(*) FILTER (status = 'FINISHED') AS n_matches,
       coalesce(sum(total_goals) FILTER (status = 'FINISHED'), 0)::BIGINT AS goals,
       100 * count(*) FILTER (status = 'FINISHED' AND result = 'H') / greatest(n_matches, 1)
           AS home_win_pct,
       goals / greatest(n_matches, 1) AS goals_per_match
FROM curated_matches
GROUP BY ROLLUP (league_code)
