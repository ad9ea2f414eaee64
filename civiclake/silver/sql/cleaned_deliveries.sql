-- Every delivery as Silver would hold it, and the whole seconds that it took to close.
-- uses: standardized_deliveries
WITH flagged AS (
    SELECT *, (closed_date < created_date) IS TRUE AS has_negative_response_time,
           (latitude BETWEEN 40.4 AND 40.95 AND longitude BETWEEN -74.3 AND -73.7
            AND NOT isnan(latitude + longitude)) IS TRUE AS has_valid_geo
    FROM standardized_deliveries
), blanked AS (
    SELECT * REPLACE (
        CASE WHEN borough IN ('MANHATTAN', 'BRONX', 'BROOKLYN', 'QUEENS', 'STATEN ISLAND')
             THEN borough END AS borough,
        CASE WHEN NOT has_negative_response_time THEN closed_date END AS closed_date,
        CASE WHEN has_valid_geo THEN latitude END AS latitude,
        CASE WHEN has_valid_geo THEN longitude END AS longitude)
    FROM flagged
)
SELECT *, (epoch_us(closed_date) - epoch_us(created_date)) // 1000000 AS seconds,
       seconds / 3600 AS response_hours,
       year(created_date)::INT AS created_year, month(created_date)::INT AS created_month,
       day(created_date)::INT AS created_day, hour(created_date)::INT AS created_hour,
       (isodow(created_date) - 1)::INT AS created_dow,
       dayname(created_date) IN ('Saturday', 'Sunday') AS is_weekend,
       hour(created_date) NOT BETWEEN 8 AND 17 AS is_after_hours,
       closed_date IS NULL AS is_open_ticket, borough IS NULL AS has_unknown_borough,
       complaint_type IS NULL AS has_null_complaint_type
FROM blanked
