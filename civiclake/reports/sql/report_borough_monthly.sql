-- uses: placed_requests
SELECT borough, month, count(*) AS total_requests FROM placed_requests GROUP BY ALL
