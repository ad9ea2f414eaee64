-- uses: line_objects as raw_records, loadable_records
SELECT line_id,
       CASE WHEN record IS NULL THEN 'malformed' WHEN unique_key IS NULL THEN 'rejected'
            ELSE 'loaded' END AS outcome,
       unique_key, created_date, closed_date, due_date, agency, complaint_type, borough, status,
       latitude, longitude, council_district, police_precinct, raw_records.loaded_at
FROM raw_records LEFT JOIN loadable_records USING (line_id)
