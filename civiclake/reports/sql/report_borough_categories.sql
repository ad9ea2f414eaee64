-- uses: placed_requests
SELECT borough, complaint_category, count(*) AS total_requests FROM placed_requests GROUP BY ALL
