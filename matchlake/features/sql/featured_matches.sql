-- The finished matches with their seven features.
SELECT *,
       CASE WHEN home_team IS NOT NULL
           THEN avg(CASE result WHEN 'H' THEN 3 WHEN 'D' THEN 1 WHEN 'A' THEN 0 END) OVER hosts
       END AS home_form,
       CASE WHEN away_team IS NOT NULL
           THEN avg(CASE result WHEN 'A' THEN 3 WHEN 'D' THEN 1 WHEN 'H' THEN 0 END) OVER guests
       END AS away_form,
       CASE WHEN home_team IS NOT NULL THEN avg(home_goals) OVER hosts END AS home_goals_avg,
       CASE WHEN away_team IS NOT NULL THEN avg(away_goals) OVER guests END AS away_goals_avg,
       CASE WHEN home_team IS NOT NULL THEN avg(away_goals) OVER hosts END AS home_conceded_avg,
       CASE WHEN away_team IS NOT NULL THEN avg(home_goals) OVER guests END AS away_conceded_avg,
       1 AS home_advantage
FROM {{finished_matches}}
WINDOW
    hosts AS (PARTITION BY home_team ORDER BY finished_no ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING),
    guests AS (PARTITION BY away_team ORDER BY finished_no ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
