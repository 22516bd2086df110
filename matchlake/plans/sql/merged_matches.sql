WITH incoming AS {{current_match_table}}
SELECT n.*,
       CASE
           WHEN NOT EXISTS (FROM curated_matches AS o WHERE o.match_id = n.match_id) THEN 'inserted'
           WHEN n.match_id IN (SELECT match_id FROM (FROM curated_matches EXCEPT FROM incoming))
               THEN 'updated'
           ELSE 'unchanged'
       END AS merge_action
FROM incoming AS n
UNION ALL
SELECT *, 'kept' FROM curated_matches ANTI JOIN incoming USING (match_id)
