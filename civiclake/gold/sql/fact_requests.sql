-- uses: requests
SELECT unique_key, fact_key, complaint_type_key, agency_key, location_key, created_date,
       closed_date, due_date, created_year, created_month, created_day, created_hour, created_dow,
       is_weekend, is_after_hours, response_hours, response_time_bucket, status, is_open_ticket,
       open_data_channel_type, borough, community_board, council_district, police_precinct,
       incident_zip, latitude, longitude, has_valid_geo, has_unknown_borough,
       has_null_complaint_type, has_negative_response_time, loaded_at
FROM requests
