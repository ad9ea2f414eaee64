-- uses: loadable_records
SELECT page_id, record_no, unique_key, created_date, closed_date, due_date, agency, complaint_type,
       borough, status, latitude, longitude, council_district, police_precinct, loaded_at
FROM loadable_records
WHERE created_date >= (
    SELECT coalesce(max(created_date) - INTERVAL 1 HOUR, TIMESTAMP '2020-01-01')
    FROM service_requests
)
