WITH answers AS (
    SELECT *,
           p_home BETWEEN 0 AND 1 AND p_draw BETWEEN 0 AND 1 AND p_away BETWEEN 0 AND 1 AS usable,
           CASE greatest(p_home, p_draw, p_away) WHEN p_home THEN 'H' WHEN p_draw THEN 'D'
                ELSE 'A' END AS predicted
    FROM (SELECT DISTINCT * FROM served_predictions)
), judged AS (
    SELECT *, (
        SELECT result FROM curated_matches AS m
        WHERE a.usable AND m.status = 'FINISHED' AND m.result IS NOT NULL
          AND m.league_code = a.league_code AND m.home_team = a.home_team
          AND m.away_team = a.away_team AND m.match_date > a.served_at
        ORDER BY match_date, match_id NULLS LAST, result LIMIT 1
    ) AS result
    FROM answers AS a
)
SELECT league_code, model, date_trunc('month', served_at)::DATE AS month,
       count(*) AS n_answers, count(*) FILTER (usable) AS n_usable, count(result) AS n_scored,
       avg((predicted = result)::INT) AS accuracy, avg((result = 'H')::INT) AS baseline,
       avg((p_home - (result = 'H')::INT) ** 2 + (p_draw - (result = 'D')::INT) ** 2
           + (p_away - (result = 'A')::INT) ** 2) AS brier
FROM judged
GROUP BY ALL
