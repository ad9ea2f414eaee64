-- Each page once, with its records if its body is one JSON array of objects.
WITH parsed AS (
    SELECT page_id, fetched_at, count(*) AS copies,
           CASE WHEN json_valid(body) THEN body::JSON END AS value
    FROM api_pages
    GROUP BY page_id, fetched_at, body
)
SELECT page_id, fetched_at, copies,
       CASE WHEN json_type(value) = 'ARRAY'
             AND list_has_all(['OBJECT'], json_type(value, '$[*]'))
            THEN json_extract(value, '$[*]') END AS records
FROM parsed
