-- uses: requests, gold_full_build
WITH checks (table_name, rule_kind, column_name, evaluated, failed) AS (
    SELECT 'silver', 'not_before', 'closed_date', count(closed_date),
           count(*) FILTER (closed_date < created_date)
    FROM requests
    UNION ALL
    SELECT table_name, 'row_count', '*', 1, (row_count = 0)::INT
    FROM gold_full_build WHERE table_name LIKE 'mart%'
    UNION ALL
    SELECT 'fact_requests', 'in_dimension',
           unnest(['complaint_type_key', 'agency_key', 'location_key']),
           unnest([count(complaint_type), count(agency), count(borough)]), 0
    FROM requests
)
SELECT *, failed = 0 AS passed FROM checks
