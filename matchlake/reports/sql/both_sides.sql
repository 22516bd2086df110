-- Each match of the input as the home team saw it, and as the away team did.
WITH games AS {{input}}, sides AS (
    SELECT *, 'home' AS side, home_team AS team, away_team AS opponent,
           home_goals AS goals_for, away_goals AS goals_against,
           translate(result, 'HA', 'WL') AS outcome
    FROM games
    UNION ALL
    SELECT *, 'away', away_team, home_team, away_goals, home_goals, translate(result, 'AH', 'WL')
    FROM games
)
SELECT *, (CASE outcome WHEN 'W' THEN 3 WHEN 'D' THEN 1 WHEN 'L' THEN 0 END)::BIGINT AS points
FROM sides
