SELECT league_code, competition_id, season,
       min(match_date::DATE) AS date_from, max(match_date::DATE) AS date_to,
       count(*) AS n_overdue, list(match_id ORDER BY match_id) AS match_ids
FROM {{current_matches}}
WHERE match_date::DATE < (SELECT max(run_date) FROM raw_matches)
  AND status IS DISTINCT FROM 'CANCELLED'
  AND (result IS NULL OR status IS NULL OR status NOT IN ('FINISHED', 'AWARDED'))
GROUP BY ALL
