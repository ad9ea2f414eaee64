-- The response-time mart's figures as whole hundredths, so that their means round exactly.
-- uses: mart_response_time
SELECT strftime(make_date(created_year, created_month, 1), '%Y-%m') AS month, borough,
       complaint_category, total_closed_requests, round(100 * avg_response_hours) AS mean_hours,
       round(100 * median_response_hours) AS median_hours, round(100 * p95_response_hours) AS p95_hours,
       round(100 * sla_breach_rate_pct) AS breach_rate
FROM mart_response_time
