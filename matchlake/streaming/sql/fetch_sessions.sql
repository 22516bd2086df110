WITH calls AS (
    SELECT * EXCLUDE (body), coalesce(http_status BETWEEN 200 AND 299, false) AS success,
           fetched_at > lag(fetched_at) OVER (
               PARTITION BY league_code, competition_id ORDER BY fetched_at, response_id
           ) + INTERVAL 60 SECONDS AS after_pause
    FROM api_responses
), numbered AS (
    SELECT *,
           count(*) FILTER (after_pause) OVER (
               PARTITION BY league_code, competition_id ORDER BY fetched_at, response_id
           ) AS session_no
    FROM calls
)
SELECT league_code, competition_id,
       min(fetched_at) AS started_at,
       max(fetched_at) AS ended_at,
       count(*) AS calls,
       count(*) FILTER (NOT success) AS failures,
       last(http_status ORDER BY fetched_at, response_id) AS last_status,
       last(success ORDER BY fetched_at, response_id) AS succeeded
FROM numbered
GROUP BY league_code, competition_id, session_no
