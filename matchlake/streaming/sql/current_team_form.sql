WITH recent AS (
    SELECT *
    FROM {{both_sides of finished_matches}}
    WHERE match_date IS NOT NULL AND team IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY team, side ORDER BY finished_no DESC) <= 5
)
SELECT team, side, count(*) AS n_matches, max(match_date) AS last_match_date,
       avg(points) AS form, avg(goals_for) AS goals_avg, avg(goals_against) AS conceded_avg
FROM recent
GROUP BY team, side
