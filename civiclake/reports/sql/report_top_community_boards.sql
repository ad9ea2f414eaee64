-- uses: dim_location
SELECT borough, community_board, total_requests, avg_response_hours, open_ticket_rate_pct,
       top_complaint_type
FROM dim_location
ORDER BY total_requests DESC, borough, community_board NULLS LAST
LIMIT 20
