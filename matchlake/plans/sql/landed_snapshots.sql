-- Per fetch, the last response that listed any entries.
SELECT *
FROM {{answered_calls}}
WHERE len(entries) > 0
QUALIFY row_number() OVER (
    PARTITION BY league_code, competition_id, requested_season, run_date
    ORDER BY fetched_at DESC, response_id DESC
) = 1
