SELECT DISTINCT row_id, unique_key, created_date, closed_date, status, loaded_at FROM service_requests
