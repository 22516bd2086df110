WITH requests AS (
    SELECT DISTINCT request_id, league_code, requested_at,
           unnest(['home', 'away']) AS side, unnest([home_team, away_team]) AS team
    FROM fixture_requests
), recent AS (
    SELECT request_id, m.side, points, goals_for, goals_against
    FROM requests AS r
    LEFT JOIN {{both_sides of finished_matches}} AS m
        ON m.league_code = r.league_code AND m.team = r.team AND m.side = r.side
        AND match_date < requested_at
    QUALIFY row_number() OVER (PARTITION BY request_id, r.side ORDER BY finished_no DESC) <= 5
)
SELECT request_id,
       count(*) FILTER (side = 'home') AS home_matches,
       count(*) FILTER (side = 'away') AS away_matches,
       avg(points) FILTER (side = 'home') AS home_form,
       avg(points) FILTER (side = 'away') AS away_form,
       avg(goals_for) FILTER (side = 'home') AS home_goals_avg,
       avg(goals_for) FILTER (side = 'away') AS away_goals_avg,
       avg(goals_against) FILTER (side = 'home') AS home_conceded_avg,
       avg(goals_against) FILTER (side = 'away') AS away_conceded_avg
FROM recent
GROUP BY request_id
