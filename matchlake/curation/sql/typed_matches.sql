-- The input's match fields, given as text, with their types, result and reason for rejection.
WITH parsed AS (
    SELECT * REPLACE (
        try_cast(regexp_extract(match_id, '^\s*([+-]?\d+)(\.0*)?\s*$', 1) AS BIGINT) AS match_id,
        try_cast(regexp_extract(home_goals, '^\s*([+-]?\d+)(\.0*)?\s*$', 1) AS BIGINT) AS home_goals,
        try_cast(regexp_extract(away_goals, '^\s*([+-]?\d+)(\.0*)?\s*$', 1) AS BIGINT) AS away_goals,
        try_cast(regexp_extract(season, '^\d{4}') AS BIGINT) AS season,
        CASE
            WHEN regexp_matches(match_date, '^\d{4}-\d\d-\d\dT[\d:.]+(Z|[+-][\d:]+)$')
                THEN try_cast(match_date AS TIMESTAMPTZ)
            WHEN regexp_matches(match_date, '^\d{4}-\d\d-\d\d(T[\d:.]+)?$')
                THEN timezone('UTC', try_cast(match_date AS TIMESTAMP))
        END AS match_date
    )
    FROM {{input}}
), scored AS (
    SELECT *, home_goals + away_goals AS total_goals,
           CASE sign(home_goals - away_goals) WHEN 1 THEN 'H' WHEN 0 THEN 'D' WHEN -1 THEN 'A' END
               AS result
    FROM parsed
)
SELECT *,
       CASE
           WHEN match_id IS NULL THEN 'missing_id'
           WHEN match_date IS NULL THEN 'bad_date'
           WHEN home_team IS NULL OR away_team IS NULL THEN 'missing_team'
           WHEN home_team = away_team THEN 'same_team'
           WHEN home_goals < 0 OR away_goals < 0 THEN 'negative_goals'
       END AS reject_reason
FROM scored
