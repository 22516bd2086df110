-- The input's finished appearances in known competitions and seasons.
SELECT league_code, competition, season, team, outcome, goals_for, goals_against
FROM {{both_sides of input}}
WHERE status = 'FINISHED' AND competition IS NOT NULL AND season IS NOT NULL
