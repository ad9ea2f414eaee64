-- uses: deliveries_with_batch as deliveries, ranked_deliveries
SELECT unique_key, row_id, created_date, closed_date, agency, complaint_type, borough, status,
       response_hours, created_year, created_month, is_open_ticket, has_valid_geo, loaded_at,
       CASE WHEN NOT in_batch THEN 'kept'
            WHEN unique_key IN (SELECT unique_key FROM service_requests) THEN 'updated'
            ELSE 'inserted' END AS change_kind
FROM ranked_deliveries
WHERE is_latest
