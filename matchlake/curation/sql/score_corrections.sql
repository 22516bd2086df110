WITH finals AS (
    SELECT *,
           row_number() OVER (PARTITION BY match_id ORDER BY run_date, snapshot_id, entry_no) AS place,
           count(*) OVER (PARTITION BY match_id) AS n_reports
    FROM {{typed_matches of raw_texts}}
    WHERE match_id IS NOT NULL AND status = 'FINISHED' AND home_goals >= 0 AND away_goals >= 0
)
SELECT match_id, b.league_code,
       a.home_goals AS first_home, a.away_goals AS first_away, a.run_date AS first_run_date,
       b.home_goals AS last_home, b.away_goals AS last_away, b.run_date AS last_run_date,
       a.result <> b.result AS result_changed
FROM finals AS a JOIN finals AS b USING (match_id)
WHERE a.place = 1 AND b.place = b.n_reports
  AND (a.home_goals <> b.home_goals OR a.away_goals <> b.away_goals)
