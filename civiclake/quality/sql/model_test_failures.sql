-- The model tests that dirty input can break, with their offending rows. A correct build passes
-- all the others.
-- uses: fact_requests
SELECT 'fact_requests' AS table_name, *
FROM (
    SELECT 'not_null' AS rule_kind, 'status' AS column_name, count(*) AS failed
    FROM fact_requests WHERE status IS NULL
    UNION ALL
    SELECT 'in_set', 'status', count(*) FROM fact_requests
    WHERE status NOT IN ('OPEN', 'CLOSED', 'ASSIGNED', 'PENDING', 'IN_PROGRESS', 'DRAFT',
                         'EMAIL_SENT', 'MORE_INFO_REQUESTED')
    UNION ALL
    SELECT 'between', 'created_date', count(*) FROM fact_requests
    WHERE created_date NOT BETWEEN TIMESTAMP '2019-12-31' AND TIMESTAMP '2026-01-01'
)
WHERE failed > 0
