WITH breaks AS (
    SELECT DISTINCT snapshot_id, entry_no,
           ['A', 'D', 'H'][2 + sign(score.half_time.home - score.half_time.away)] AS half_time_result
    FROM raw_matches
)
SELECT league_code, half_time_result, result,
       count(*) AS n_matches,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY league_code, half_time_result) AS share_pct
FROM {{current_matches}} JOIN breaks USING (snapshot_id, entry_no)
WHERE status = 'FINISHED' AND half_time_result IS NOT NULL AND result IS NOT NULL
GROUP BY league_code, half_time_result, result
