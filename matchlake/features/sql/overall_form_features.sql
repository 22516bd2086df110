SELECT team, row_number() OVER recent AS appearance_no, match_id, match_date, side,
       avg(points) OVER recent AS form,
       avg(goals_for) OVER recent AS goals_avg,
       avg(goals_against) OVER recent AS conceded_avg,
       timezone('UTC', match_date)::DATE - lag(timezone('UTC', match_date)::DATE) OVER recent
           AS rest_days
FROM {{both_sides of finished_matches}}
WHERE match_date IS NOT NULL AND team <> opponent
WINDOW recent AS (PARTITION BY team ORDER BY finished_no ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
