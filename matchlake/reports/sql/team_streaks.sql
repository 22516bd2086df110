WITH careers AS (
    SELECT team, string_agg(outcome, '' ORDER BY finished_no) AS outcomes
    FROM {{both_sides of finished_matches}}
    WHERE result IS NOT NULL AND match_date IS NOT NULL AND team <> opponent
    GROUP BY team
)
SELECT team,
       length(outcomes) AS played,
       coalesce(length(list_max(regexp_extract_all(outcomes, 'W+'))), 0) AS longest_wins,
       list_max([length(run) FOR run IN string_split(outcomes, 'L')]) AS longest_unbeaten,
       coalesce(length(list_max(regexp_extract_all(outcomes, 'L+'))), 0) AS longest_losses,
       length(outcomes) - length(rtrim(outcomes, right(outcomes, 1))) AS current_run,
       right(outcomes, 5) AS last_five
FROM careers
