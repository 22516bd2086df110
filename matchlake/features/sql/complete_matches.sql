-- The finished matches that have all seven features.
SELECT *
FROM {{featured_matches}}
WHERE home_form + away_form + home_goals_avg + away_goals_avg + home_conceded_avg
    + away_conceded_avg IS NOT NULL
