-- uses: requests
SELECT agency, count(*) AS total_requests,
       count(*) FILTER (has_negative_response_time) AS closed_before_created,
       count(*) FILTER (closed_date = created_date) AS closed_at_creation,
       count(*) FILTER (status = 'CLOSED' AND closed_date IS NULL) AS closed_status_but_open,
       count(closed_date) FILTER (status IS DISTINCT FROM 'CLOSED') AS closed_but_other_status,
       count(*) - count(borough) AS unknown_borough, count(*) - count(complaint_type) AS null_type,
       count(*) - count(latitude) AS invalid_geo
FROM requests
GROUP BY agency
