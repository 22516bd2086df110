WITH sightings AS (
    SELECT DISTINCT match_id, run_date, snapshot_id, entry_no,
           status, match_date, home_goals, away_goals
    FROM {{typed_matches of raw_texts}}
    WHERE match_id IS NOT NULL
), placed AS (
    SELECT *,
           row_number() OVER (PARTITION BY match_id ORDER BY run_date, snapshot_id, entry_no) AS place
    FROM sightings
), runs AS (
    SELECT *,
           place - row_number() OVER (
               PARTITION BY match_id, status, match_date, home_goals, away_goals ORDER BY place
           ) AS run
    FROM placed
)
SELECT match_id, row_number() OVER history AS version_no, status, match_date, home_goals, away_goals,
       min(run_date) AS valid_from,
       lead(min(run_date)) OVER history AS valid_to,
       count(*) AS sightings
FROM runs
GROUP BY match_id, status, match_date, home_goals, away_goals, run
WINDOW history AS (PARTITION BY match_id ORDER BY min(place))
