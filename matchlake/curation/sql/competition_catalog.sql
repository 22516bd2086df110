SELECT r.competition.id AS competition_id,
       last(r.competition.name ORDER BY run_date, snapshot_id, entry_no)
           FILTER (r.competition.name IS NOT NULL) AS competition,
       last(r.competition.code ORDER BY run_date, snapshot_id, entry_no)
           FILTER (r.competition.code IS NOT NULL) AS competition_code,
       min(run_date) AS first_seen,
       max(run_date) AS last_seen,
       count(DISTINCT r.competition.name) AS n_names
FROM raw_matches AS r
WHERE r.competition.id IS NOT NULL
GROUP BY 1
