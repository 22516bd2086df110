SELECT league_code, coalesce(league_name, league_code) AS league_name,
       count(match_id) AS n_matches,
       coalesce(sum(total_goals), 0)::BIGINT AS goals,
       round_even(goals / nullif(n_matches, 0) * 100, 0) / 100 AS avg_goals,
       list_position(['PL', 'FL1', 'BL1', 'SA', 'PD'], league_code) AS display_order
FROM {{finished_matches}} LEFT JOIN league_names USING (league_code)
GROUP BY 1, 2
