-- uses: placed_requests
SELECT complaint_category, count(*) AS total_requests,
       round(count(*) / count(DISTINCT (month, borough))) AS avg_monthly_volume
FROM placed_requests
GROUP BY ALL
ORDER BY total_requests DESC, complaint_category
LIMIT 10
