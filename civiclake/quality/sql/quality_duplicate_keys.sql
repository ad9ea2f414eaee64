WITH contents AS (
    SELECT unique_key, count(*) AS distinct_contents
    FROM (SELECT DISTINCT * EXCLUDE (row_id, loaded_at) FROM service_requests)
    GROUP BY unique_key
)
SELECT unique_key, count(*) AS row_count, count(DISTINCT row_id) AS deliveries, distinct_contents,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       CASE WHEN deliveries = 1 THEN 'replayed' WHEN distinct_contents = 1 THEN 'refetched'
            ELSE 'changed' END AS duplicate_kind
FROM service_requests JOIN contents USING (unique_key)
GROUP BY unique_key, distinct_contents
HAVING count(*) > 1
