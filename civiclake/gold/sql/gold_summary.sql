-- Each Gold table's size and requests, with the open and overdue ones where it tells them.
-- uses: gold_full_build
SELECT *,
       CASE table_name
           WHEN 'fact_requests' THEN (SELECT count(*) FROM fact_requests WHERE is_open_ticket)
           WHEN 'mart_complaint_trends'
               THEN (SELECT coalesce(sum(open_requests), 0) FROM mart_complaint_trends)
           WHEN 'mart_agency_performance'
               THEN (SELECT coalesce(sum(open_requests), 0) FROM mart_agency_performance)
       END::BIGINT AS open_requests,
       CASE table_name
           WHEN 'mart_agency_performance'
               THEN (SELECT coalesce(sum(overdue_requests), 0) FROM mart_agency_performance)
       END::BIGINT AS overdue_requests
FROM gold_full_build
