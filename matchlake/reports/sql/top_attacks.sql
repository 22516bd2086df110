SELECT scope, side,
       row_number() OVER (PARTITION BY scope, side ORDER BY goals_for DESC, rank) AS attack_rank,
       team, goals_for, rank AS table_rank
FROM {{scoped_standings}}
QUALIFY attack_rank <= 10
