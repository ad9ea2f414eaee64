-- uses: placed_requests
SELECT month, complaint_category, count(*) AS total_requests FROM placed_requests GROUP BY ALL
