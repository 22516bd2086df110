-- League table figures from the input's outcomes and goals, grouped by its other columns.
WITH sums AS (
    SELECT * EXCLUDE (outcome, goals_for, goals_against),
           count(outcome) AS played,
           count(*) FILTER (outcome = 'W') AS won,
           count(*) FILTER (outcome = 'D') AS drawn,
           count(*) FILTER (outcome = 'L') AS lost,
           coalesce(sum(goals_for), 0)::BIGINT AS goals_for,
           coalesce(sum(goals_against), 0)::BIGINT AS goals_against
    FROM {{input}}
    WHERE team IS NOT NULL
    GROUP BY ALL
)
SELECT *, goals_for - goals_against AS goal_diff, 3 * won + drawn AS points FROM sums
