SELECT league_code, team, count(*) AS appearances,
       first_value(team) OVER club AS usual_name,
       first_value(count(*)) OVER club AS usual_appearances
FROM (SELECT league_code, unnest([home_team, away_team]) AS team FROM curated_matches)
GROUP BY league_code, team
WINDOW club AS (
    PARTITION BY league_code, lower(nfc_normalize(trim(team))) ORDER BY count(*) DESC, team
)
QUALIFY team <> usual_name
