-- Calls that succeeded with a well-formed JSON object, and the entries that it lists.
WITH parsed AS (
    SELECT * EXCLUDE (body), CASE WHEN json_valid(body) THEN body::JSON END AS document
    FROM api_responses
    WHERE http_status BETWEEN 200 AND 299
)
SELECT * EXCLUDE (document), json_extract(document, '$.matches[*]') AS entries
FROM parsed
WHERE json_type(document) = 'OBJECT'
