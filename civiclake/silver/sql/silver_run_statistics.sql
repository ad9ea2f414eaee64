-- uses: silver_full_refresh
WITH runs AS (
    SELECT 1 AS run_no, unique_key FROM service_requests
    UNION ALL
    SELECT 2, unique_key FROM request_batch
    WHERE created_date > (SELECT coalesce(max(created_date), '-infinity') FROM silver_full_refresh)
)
SELECT run_no, count(unique_key) AS input_rows, count(DISTINCT unique_key) AS deduplicated_rows,
       input_rows - deduplicated_rows AS dropped_rows,
       CASE WHEN input_rows = 0 THEN 0
            ELSE (SELECT count(DISTINCT unique_key) FROM runs WHERE runs.run_no <= numbers.run_no)
       END AS written_rows
FROM (VALUES (1), (2), (3)) AS numbers (run_no) LEFT JOIN runs USING (run_no)
GROUP BY run_no
