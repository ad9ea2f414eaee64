-- uses: requests
SELECT complaint_category, created_hour AS hour, count(*) AS total_requests
FROM requests
WHERE complaint_type IS NOT NULL
GROUP BY ALL
