SELECT team AS team_a, opponent AS team_b,
       count(*) AS meetings,
       count(*) FILTER (outcome = 'W') AS wins_a,
       count(*) FILTER (outcome = 'D') AS draws,
       count(*) FILTER (outcome = 'L') AS wins_b,
       coalesce(sum(goals_for), 0)::BIGINT AS goals_a,
       coalesce(sum(goals_against), 0)::BIGINT AS goals_b,
       max(match_date) AS last_meeting
FROM {{both_sides of finished_matches}}
WHERE result IS NOT NULL AND team < opponent
GROUP BY team, opponent
