-- uses: loadable_records
SELECT page_id, record_no, unique_key, created_date, closed_date, due_date, agency, complaint_type,
       borough, status, latitude, longitude, council_district, police_precinct, loaded_at
FROM loadable_records
WHERE created_date >= TIMESTAMP '2021-01-01'
ORDER BY created_date, page_id, record_no
LIMIT 10000
