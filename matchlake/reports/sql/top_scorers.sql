SELECT row_number() OVER (ORDER BY sum(goals_for) DESC, team NULLS LAST) AS rank,
       team,
       sum(goals_for)::DOUBLE AS total_goals_scored,
       count(*) AS matches_played,
       round(sum(goals_for) / count(*) * 100) / 100 AS goals_per_game
FROM {{both_sides of finished_matches}}
WHERE goals_for IS NOT NULL
GROUP BY team
QUALIFY rank <= 10
