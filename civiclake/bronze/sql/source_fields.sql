-- The names of the source's fields.
SELECT column_name AS field_name
FROM (DESCRIBE service_requests)
WHERE column_name NOT IN ('row_id', 'loaded_at')
