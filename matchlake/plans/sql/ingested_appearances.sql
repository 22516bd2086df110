-- The finished appearances in the ingested matches, with competitions pooled.
SELECT league_code, season, team, outcome, goals_for, goals_against
FROM {{both_sides of ingested_matches}}
WHERE status = 'FINISHED'
