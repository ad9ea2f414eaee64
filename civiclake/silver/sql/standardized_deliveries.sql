-- Every delivery with its text tidied or trimmed and its aliases resolved.
-- uses: deliveries
WITH spelled AS (
    SELECT * EXCLUDE (agency, complaint_type, descriptor, borough, status, facility_type,
                      location_type, open_data_channel_type, park_borough, incident_address,
                      street_name, cross_street_1, cross_street_2, city, landmark,
                      resolution_description, agency_name),
           nullif(upper(replace(trim(regexp_replace(
               COLUMNS(['agency', 'complaint_type', 'descriptor', 'borough', 'status',
                        'facility_type', 'location_type', 'open_data_channel_type', 'park_borough']),
               '[\t-\r\x85\pZ]+', ' ', 'g')), 'ß', 'ss')), ''),
           nullif(regexp_replace(
               COLUMNS(['incident_address', 'street_name', 'cross_street_1', 'cross_street_2',
                        'city', 'landmark', 'resolution_description', 'agency_name']),
               '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '')
    FROM deliveries
)
SELECT spelled.* REPLACE (coalesce(types.clean_value, complaint_type) AS complaint_type,
                          coalesce(statuses.clean_value, status) AS status)
FROM spelled
LEFT JOIN type_aliases AS types ON types.raw_value = complaint_type
LEFT JOIN status_aliases AS statuses ON statuses.raw_value = status
