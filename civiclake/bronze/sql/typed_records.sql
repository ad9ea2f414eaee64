-- Raw records with their declared fields as typed columns.
-- uses: raw_records
WITH texts AS (
    SELECT *, unnest(json_transform(record, '{
        "unique_key": "TEXT", "created_date": "TEXT", "closed_date": "TEXT", "agency": "TEXT",
        "agency_name": "TEXT", "complaint_type": "TEXT", "descriptor": "TEXT",
        "location_type": "TEXT", "incident_zip": "TEXT", "incident_address": "TEXT",
        "street_name": "TEXT", "cross_street_1": "TEXT", "cross_street_2": "TEXT", "city": "TEXT",
        "landmark": "TEXT", "facility_type": "TEXT", "status": "TEXT", "due_date": "TEXT",
        "resolution_description": "TEXT", "resolution_action_updated_date": "TEXT",
        "community_board": "TEXT", "bbl": "TEXT", "borough": "TEXT",
        "x_coordinate_state_plane": "TEXT", "y_coordinate_state_plane": "TEXT",
        "open_data_channel_type": "TEXT", "park_facility_name": "TEXT", "park_borough": "TEXT",
        "vehicle_type": "TEXT", "taxi_company_borough": "TEXT", "taxi_pick_up_location": "TEXT",
        "bridge_highway_name": "TEXT", "bridge_highway_direction": "TEXT", "road_ramp": "TEXT",
        "bridge_highway_segment": "TEXT", "latitude": "TEXT", "longitude": "TEXT",
        "council_district": "TEXT", "police_precinct": "TEXT"}'))
    FROM raw_records
)
SELECT * EXCLUDE (created_date, closed_date, due_date, resolution_action_updated_date,
                  latitude, longitude, council_district, police_precinct),
       CASE WHEN regexp_full_match(COLUMNS('^.*_date$'),
                '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?')
            THEN try_cast(regexp_replace(COLUMNS('^.*_date$'), '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
       END AS "\0",
       CASE WHEN regexp_full_match(COLUMNS('^.*itude$'), ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 AND isfinite(try_cast(COLUMNS('^.*itude$') AS DOUBLE))
            THEN try_cast(COLUMNS('^.*itude$') AS DOUBLE)
       END AS "\0",
       CASE WHEN regexp_full_match(COLUMNS('^(council_district|police_precinct)$'), ' *[+-]?\d+ *')
            THEN try_cast(COLUMNS('^(council_district|police_precinct)$') AS BIGINT)
       END AS "\0"
FROM texts
