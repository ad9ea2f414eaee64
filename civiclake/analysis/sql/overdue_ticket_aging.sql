-- uses: requests
WITH aged AS (
    SELECT *, TIMESTAMP '2025-12-24 06:00:00' AS as_of,
           (epoch_us(as_of) - epoch_us(created_date)) // 1000000 / 3600 AS age
    FROM requests
)
SELECT agency,
       CASE WHEN age > 720 THEN 'OVER_1_MONTH' WHEN age > 168 THEN 'WITHIN_1_MONTH'
            WHEN age > 72 THEN 'WITHIN_1_WEEK' WHEN age > 24 THEN 'WITHIN_3_DAYS'
            ELSE 'SAME_DAY' END AS age_bucket,
       count(*) AS open_requests, count(*) FILTER (due_date < as_of) AS overdue_requests,
       count(*) - count(due_date) AS no_deadline_requests, min(created_date) AS oldest_created,
       first(unique_key ORDER BY created_date, unique_key) AS oldest_key
FROM aged
WHERE is_open_ticket AND agency IS NOT NULL AND created_date <= as_of
GROUP BY agency, age_bucket
