-- uses: requests
SELECT created_date::DATE AS created_day, complaint_category, count(*) AS total_requests
FROM requests
WHERE complaint_type IS NOT NULL
GROUP BY ALL
