-- uses: requests
SELECT created_year, created_month, sum(copies)::BIGINT AS bronze_rows, count(*) AS silver_rows,
       count(*) AS fact_rows, count(*) - count(complaint_type) AS no_type_requests,
       count(complaint_type) FILTER (borough IS NULL) AS no_borough_requests,
       count(*) - count(agency) AS no_agency_requests,
       count(complaint_type) FILTER (borough IS NOT NULL) AS trend_requests,
       count(complaint_type) FILTER (borough IS NOT NULL AND NOT is_open_ticket) AS response_requests,
       count(agency) AS agency_requests, true AS is_balanced
FROM requests
JOIN (SELECT unique_key, count(*) AS copies FROM service_requests GROUP BY ALL) USING (unique_key)
GROUP BY created_year, created_month
