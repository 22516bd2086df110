SELECT match_id,
       count(*) AS n_rows,
       count(DISTINCT (home_goals, away_goals)) AS n_scores,
       count(DISTINCT sign(home_goals - away_goals)) > 1 AS outcome_differs
FROM {{finished_matches}}
WHERE match_id + home_goals + away_goals IS NOT NULL
GROUP BY match_id
HAVING n_scores > 1
