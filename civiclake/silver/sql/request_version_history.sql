-- uses: standardized_deliveries
WITH once AS (
    SELECT DISTINCT unique_key, row_id, loaded_at, agency, complaint_type, status, closed_date
    FROM standardized_deliveries
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY unique_key
                                 ORDER BY loaded_at NULLS FIRST, row_id) AS place,
           row_number() OVER (PARTITION BY unique_key, agency, complaint_type, status, closed_date
                              ORDER BY loaded_at NULLS FIRST, row_id) AS place_among_equals
    FROM once
), versions AS (
    SELECT unique_key, agency, complaint_type, status, closed_date, count(*) AS deliveries,
           min(place) AS first_place, first(loaded_at ORDER BY place) AS valid_from
    FROM islands
    GROUP BY unique_key, agency, complaint_type, status, closed_date, place - place_among_equals
)
SELECT * EXCLUDE (first_place), (row_number() OVER in_order)::INT AS version_no,
       lead(valid_from) OVER in_order AS valid_to,
       lead(first_place) OVER in_order IS NULL AS is_current
FROM versions
WINDOW in_order AS (PARTITION BY unique_key ORDER BY first_place)
