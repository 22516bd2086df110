WITH RECURSIVE members AS (
    SELECT object_key, landed_at, NULL::VARCHAR AS field_path, entry AS content
    FROM {{listed_entries of judged_files}}
    UNION ALL
    SELECT object_key, landed_at, concat_ws('.', field_path, unnest(json_keys(content))),
           unnest(json_extract(content, '$.*'))
    FROM members
    WHERE json_type(content) = 'OBJECT'
)
SELECT field_path,
       CASE
           WHEN json_type(content) IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL')
               THEN lower(json_type(content))
           WHEN json_type(content) = 'VARCHAR' THEN 'string'
           ELSE 'number'
       END AS json_type,
       count(*) AS occurrences,
       count(DISTINCT object_key) AS n_files,
       min(landed_at) AS first_landed,
       max(landed_at) AS last_landed
FROM members
WHERE field_path IS NOT NULL
GROUP BY 1, 2
