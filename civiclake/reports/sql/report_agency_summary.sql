-- uses: dim_agency
SELECT * EXCLUDE (agency_key) FROM dim_agency
