-- uses: mart_agency_performance
SELECT agency, strftime(make_date(created_year, created_month, 1), '%Y-%m') AS month, total_requests,
       closure_rate_pct, avg_response_hours, overdue_requests, performance_tier
FROM mart_agency_performance
