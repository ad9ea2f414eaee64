-- uses: dim_agency
SELECT agency_category, round(avg(round(10 * closure_rate_pct))) / 10 AS avg_closure_rate,
       round(avg(round(10 * avg_response_hours))) / 10 AS avg_response_hours,
       round(avg(round(10 * median_response_hours))) / 10 AS median_response_hours,
       sum(total_requests)::BIGINT AS total_requests, count(*) AS agency_count
FROM dim_agency
GROUP BY agency_category
