WITH games AS (
    SELECT *, CAST(date_trunc('week', timezone('UTC', match_date)) AS DATE) AS played_in
    FROM {{both_sides of finished_matches}}
    WHERE competition IS NOT NULL AND season IS NOT NULL AND match_date IS NOT NULL
), weeks AS (
    SELECT DISTINCT league_code, competition, season, played_in AS round_week FROM games
), sums AS (
    SELECT league_code, competition, season, round_week, team,
           count(outcome) FILTER (played_in <= round_week) AS played,
           coalesce(sum(points) FILTER (played_in <= round_week), 0)::BIGINT AS points,
           coalesce(sum(goals_for) FILTER (played_in <= round_week), 0)::BIGINT AS goals_for,
           coalesce(
               sum(coalesce(games.goals_for, 0) - coalesce(goals_against, 0))
                   FILTER (played_in <= round_week),
               0
           )::BIGINT AS goal_diff
    FROM games JOIN weeks USING (league_code, competition, season)
    WHERE team IS NOT NULL
    GROUP BY league_code, competition, season, round_week, team
), ranked AS (
    SELECT *,
           row_number() OVER (
               PARTITION BY league_code, competition, season, round_week
               ORDER BY points DESC, goal_diff DESC, goals_for DESC, team
           ) AS rank
    FROM sums
)
SELECT *,
       lag(rank) OVER (PARTITION BY league_code, competition, season, team ORDER BY round_week) - rank
           AS places_gained
FROM ranked
