-- uses: report_borough_scorecard
SELECT borough, total_requests, avg_response_hours, open_rate_pct FROM report_borough_scorecard
