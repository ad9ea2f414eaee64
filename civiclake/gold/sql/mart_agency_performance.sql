-- uses: requests, dim_agency
WITH months AS (
    SELECT created_year, created_month, agency, count(*) AS total_requests,
           count(*) - count(closed_date) AS open_requests, count(closed_date) AS closed_requests,
           count(*) FILTER (is_open_ticket AND due_date < TIMESTAMP '2026-01-01') AS overdue_requests,
           round(sum(seconds) / (360 * count(seconds))) / 10 AS avg_response_hours,
           round(median(seconds) / 360) / 10 AS median_response_hours,
           round(round(quantile_cont(100 * seconds, 0.95)) / 36000) / 10 AS p95_response_hours,
           round(1000 * count(closed_date) / count(*)) / 10 AS closure_rate_pct,
           lag(count(*)) OVER (PARTITION BY agency ORDER BY created_year, created_month) AS earlier
    FROM requests
    GROUP BY created_year, created_month, agency
)
SELECT months.* EXCLUDE (earlier), agency_key, agency_name, agency_category,
       md5(concat_ws('-', created_year, created_month, agency)) AS surrogate_key,
       round(1000 * overdue_requests / nullif(open_requests, 0)) / 10 AS overdue_rate_pct,
       round(1000 * (months.total_requests - earlier) / earlier)::BIGINT / 10 AS mom_volume_change_pct,
       CASE WHEN months.closure_rate_pct < 70 THEN 'NEEDS_IMPROVEMENT'
            WHEN months.closure_rate_pct < 85 THEN 'FAIR'
            WHEN months.closure_rate_pct < 95 THEN 'GOOD' ELSE 'EXCELLENT' END AS performance_tier
FROM months JOIN dim_agency USING (agency)
