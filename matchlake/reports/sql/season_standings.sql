SELECT league_code, competition, season, team,
       row_number() OVER (
           PARTITION BY league_code, competition, season
           ORDER BY points DESC, goal_diff DESC, goals_for DESC, team
       ) AS rank,
       * EXCLUDE (league_code, competition, season, team)
FROM {{table_rows of season_appearances of finished_matches}}
