SELECT scope, side, team,
       row_number() OVER (
           PARTITION BY scope, side ORDER BY points DESC, goal_diff DESC, goals_for DESC, team
       ) AS rank,
       * EXCLUDE (scope, side, team)
FROM {{table_rows of view_appearances}}
