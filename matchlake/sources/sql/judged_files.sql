-- Every file with its league, day, verdict and, if it is loaded, its entries.
WITH parsed AS (
    SELECT *,
           nullif(regexp_extract(object_key, '^raw/([^/]+)/', 1), '') AS league_code,
           try_cast(regexp_extract(object_key, '^raw/[^/]+/(\d{4}-\d\d-\d\d)/', 1) AS DATE) AS run_date,
           CASE WHEN json_valid(body) THEN body::JSON END AS document
    FROM raw_files
), judged AS (
    SELECT *,
           CASE
               WHEN league_code IS NULL THEN 'outside'
               WHEN NOT ends_with(object_key, '.json') THEN 'not_json'
               WHEN document IS NULL THEN 'malformed'
               WHEN json_type(document) <> 'ARRAY' THEN 'not_array'
               WHEN json_array_length(document) = 0 THEN 'empty_array'
               ELSE 'loaded'
           END AS verdict
    FROM parsed
)
SELECT object_key, landed_at, league_code, run_date, verdict, strlen(body) AS n_bytes,
       CASE WHEN verdict = 'loaded' THEN json_extract(document, '$[*]') END AS entries
FROM judged
