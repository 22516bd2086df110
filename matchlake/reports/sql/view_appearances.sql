-- Each appearance in every scope and view, without figures where the view does not cover it.
SELECT scope, shown AS side, team,
       CASE WHEN shown IN ('both', a.side) THEN outcome END AS outcome,
       CASE WHEN shown IN ('both', a.side) THEN goals_for END AS goals_for,
       CASE WHEN shown IN ('both', a.side) THEN goals_against END AS goals_against
FROM (
    SELECT *, unnest(['both', 'home', 'away']) AS shown
    FROM {{both_scopes of both_sides of finished_matches}}
) AS a
