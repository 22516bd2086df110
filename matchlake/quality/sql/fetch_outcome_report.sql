WITH calls AS (
    SELECT c.*, a.entries,
           max(len(a.entries)) OVER (
               PARTITION BY c.league_code, c.competition_id, c.requested_season, c.run_date
           ) AS best,
           (c.competition_id, c.requested_season, c.run_date) AS request
    FROM api_responses AS c LEFT JOIN {{answered_calls}} AS a USING (response_id)
)
SELECT league_code,
       count(*) AS calls,
       count(*) FILTER (attempt > 1) AS retries,
       count(*) FILTER (http_status = 429) AS rate_limited,
       count(*) FILTER (http_status IS NULL) AS network_errors,
       count(*) FILTER (NOT season_sent) AS fallbacks,
       count(DISTINCT request) FILTER (best > 0) AS fetches_with_data,
       count(DISTINCT request) FILTER (best = 0) AS fetches_empty,
       count(DISTINCT request) FILTER (best IS NULL) AS fetches_failed
FROM calls
GROUP BY league_code
