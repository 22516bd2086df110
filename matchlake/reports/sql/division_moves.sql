WITH divisions AS (
    SELECT league_code, team, season, competition
    FROM (FROM curated_matches, unnest([home_team, away_team]) AS sides (team))
    WHERE team IS NOT NULL AND competition IS NOT NULL AND season IS NOT NULL
    GROUP BY league_code, team, season, competition
    QUALIFY row_number() OVER (
        PARTITION BY league_code, team, season ORDER BY count(*) DESC, competition
    ) = 1
), tiered AS (
    FROM divisions LEFT JOIN competition_tiers USING (league_code, competition)
)
SELECT league_code, team, later.season,
       earlier.competition AS from_competition, later.competition AS to_competition,
       earlier.tier AS from_tier, later.tier AS to_tier,
       CASE sign(to_tier - from_tier) WHEN -1 THEN 'promoted' WHEN 1 THEN 'relegated'
            ELSE 'unknown' END AS move
FROM tiered AS earlier JOIN tiered AS later USING (league_code, team)
WHERE later.season = earlier.season + 1 AND later.competition <> earlier.competition
  AND (later.tier = earlier.tier) IS NOT TRUE
