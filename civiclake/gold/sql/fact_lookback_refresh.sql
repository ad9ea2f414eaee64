-- uses: deliveries_with_batch as deliveries, requests
SELECT unique_key, fact_key, complaint_type_key, agency_key, location_key, created_date, closed_date,
       created_year, created_month, response_hours, response_time_bucket, status, is_open_ticket,
       loaded_at, refreshed_key IS NOT NULL AS was_refreshed
FROM keyed_deliveries
LEFT JOIN (
    SELECT unique_key AS refreshed_key FROM requests WHERE created_date >= TIMESTAMP '2025-12-29'
) ON refreshed_key = unique_key
WHERE CASE WHEN refreshed_key IS NULL THEN was_stored ELSE is_latest END
