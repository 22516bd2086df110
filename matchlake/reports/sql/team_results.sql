-- The results of the team that leads PL.
SELECT team, side, row_number() OVER so_far AS match_no, match_id, match_date, competition, season,
       opponent, goals_for, goals_against, outcome,
       (sum(coalesce(points, 0)) OVER so_far)::BIGINT AS points_so_far
FROM {{both_sides of finished_matches}}
WHERE league_code = 'PL'
  AND team = (SELECT team FROM {{standings_board}} WHERE scope = 'PL' AND rank = 1)
WINDOW so_far AS (PARTITION BY side ORDER BY finished_no)
