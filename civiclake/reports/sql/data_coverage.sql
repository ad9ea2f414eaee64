-- The data coverage report without its refresh time, which differs from run to run.
-- uses: requests
SELECT min(created_date)::DATE AS data_from, max(created_date)::DATE AS data_through,
       count(*) AS total_fact_rows
FROM requests
