-- uses: fact_requests, dim_complaint_type, dim_agency, dim_location, mart_response_time
-- uses: mart_complaint_trends, mart_agency_performance, mart_seasonal_patterns
SELECT table_name, row_count, coalesce(covered, 0)::BIGINT AS requests_covered
FROM (
    SELECT 'fact_requests' AS table_name, count(*) AS row_count, count(*) AS covered FROM fact_requests
    UNION ALL SELECT 'dim_complaint_type', count(*), sum(total_requests) FROM dim_complaint_type
    UNION ALL SELECT 'dim_agency', count(*), sum(total_requests) FROM dim_agency
    UNION ALL SELECT 'dim_location', count(*), sum(total_requests) FROM dim_location
    UNION ALL SELECT 'mart_response_time', count(*), sum(total_closed_requests) FROM mart_response_time
    UNION ALL SELECT 'mart_complaint_trends', count(*), sum(total_requests) FROM mart_complaint_trends
    UNION ALL SELECT 'mart_agency_performance', count(*), sum(total_requests) FROM mart_agency_performance
    UNION ALL SELECT 'mart_seasonal_patterns', count(*), sum(total_requests) FROM mart_seasonal_patterns
)
