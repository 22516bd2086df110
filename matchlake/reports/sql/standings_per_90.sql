SELECT scope, side, team, played, points,
       round_even(goals_for / nullif(played, 0) * 100, 0) / 100 AS goals_for_per_90,
       round_even(goals_against / nullif(played, 0) * 100, 0) / 100 AS goals_against_per_90,
       round_even(goal_diff / nullif(played, 0) * 100, 0) / 100 + 0 AS goal_diff_per_90
FROM {{scoped_standings}}
