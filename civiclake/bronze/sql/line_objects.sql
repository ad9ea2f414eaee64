-- Each feed line once, with its record if the payload is one JSON object.
SELECT line_id, landed_at AS loaded_at,
       CASE WHEN NOT json_valid(payload) THEN NULL
            WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END AS record
FROM (SELECT DISTINCT * FROM feed_lines)
