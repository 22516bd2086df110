-- The complete matches with a result, numbered in time order and split 80 to 20.
SELECT *,
       row_number() OVER (ORDER BY finished_no) AS row_no,
       (strpos('HDA', result) - 1)::INTEGER AS label,
       if(5 * row_no <= 4 * count(*) OVER (), 'train', 'test') AS split
FROM {{complete_matches}}
WHERE result IS NOT NULL
