-- The newest valid version of each raw match.
SELECT *
FROM {{typed_matches of raw_texts}}
WHERE reject_reason IS NULL
QUALIFY row_number() OVER (
    PARTITION BY match_id ORDER BY run_date DESC, snapshot_id DESC, entry_no DESC
) = 1
