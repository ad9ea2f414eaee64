-- uses: deliveries_with_batch as deliveries, ranked_deliveries
SELECT unique_key, row_id, created_date, closed_date, agency, complaint_type, borough, status,
       response_hours, created_year, created_month, is_open_ticket, has_valid_geo, loaded_at,
       in_batch AS from_batch
FROM ranked_deliveries
WHERE was_stored OR (in_batch AND created_date > (
    SELECT coalesce(max(created_date), '-infinity') FROM ranked_deliveries WHERE was_stored))
QUALIFY row_number() OVER (PARTITION BY unique_key
                           ORDER BY in_batch DESC, loaded_at DESC NULLS LAST, row_id DESC) = 1
