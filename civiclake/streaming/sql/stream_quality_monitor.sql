SELECT loaded_at::DATE AS load_day, count(*) AS total_rows,
       count(*) - count(complaint_type) AS null_type_rows, count(*) - count(agency) AS null_agency_rows,
       count(borough) AS borough_rows,
       count(*) FILTER (borough NOT IN ('Manhattan', 'Bronx', 'Brooklyn', 'Queens', 'Staten Island',
                                        'Unspecified')) AS bad_borough_rows,
       100 * greatest(null_type_rows, null_agency_rows) > total_rows
           OR 20 * bad_borough_rows > borough_rows AS alert
FROM service_requests
GROUP BY load_day
