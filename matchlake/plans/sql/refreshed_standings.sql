SELECT league_code, season, team,
       row_number() OVER (
           PARTITION BY league_code, season ORDER BY points DESC, goal_diff DESC, goals_for DESC, team
       ) AS rank,
       * EXCLUDE (league_code, season, team)
FROM {{table_rows of ingested_appearances}}
