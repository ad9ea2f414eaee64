-- uses: silver_full_refresh
SELECT * EXCLUDE (row_id, bbl, cross_street_1, cross_street_2, landmark, x_coordinate_state_plane,
                  y_coordinate_state_plane, vehicle_type, taxi_company_borough,
                  taxi_pick_up_location, bridge_highway_name, bridge_highway_direction, road_ramp,
                  bridge_highway_segment)
FROM silver_full_refresh
