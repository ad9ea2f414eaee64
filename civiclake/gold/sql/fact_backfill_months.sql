-- uses: deliveries_with_batch as deliveries, keyed_deliveries
SELECT unique_key, fact_key, complaint_type_key, agency_key, location_key, created_date, closed_date,
       created_year, created_month, response_hours, response_time_bucket, status, is_open_ticket,
       loaded_at,
       bool_or(created_year = 2025 AND created_month >= 7) OVER (PARTITION BY unique_key) AS was_refreshed
FROM keyed_deliveries
WHERE is_latest OR was_stored
QUALIFY CASE WHEN was_refreshed THEN is_latest ELSE was_stored END
