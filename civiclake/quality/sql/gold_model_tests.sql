-- uses: model_test_failures
WITH listed (table_name, kinds, columns) AS (VALUES
    ('silver', ['not_null', 'unique'], ['unique_key']),
    ('silver', ['not_null'], ['created_date']),
    ('silver', ['in_set'], ['borough']),
    ('fact_requests', ['not_null', 'unique'], ['fact_key', 'unique_key']),
    ('fact_requests', ['not_null'], ['created_date', 'status']),
    ('fact_requests', ['in_set'], ['borough', 'status']),
    ('fact_requests', ['between'], ['created_date', 'response_hours']),
    ('dim_complaint_type', ['not_null', 'unique'], ['complaint_type_key', 'complaint_type']),
    ('dim_complaint_type', ['not_null', 'in_set'], ['complaint_category']),
    ('dim_agency', ['not_null', 'unique'], ['agency_key', 'agency']),
    ('dim_agency', ['between'], ['closure_rate_pct']),
    ('dim_location', ['not_null', 'unique'], ['location_key']),
    ('dim_location', ['not_null', 'in_set'], ['borough']),
    ('mart_response_time', ['not_null', 'unique'], ['surrogate_key']),
    ('mart_response_time', ['between'], ['avg_response_hours', 'sla_breach_rate_pct']),
    ('mart_complaint_trends', ['not_null', 'unique'], ['surrogate_key']),
    ('mart_complaint_trends', ['between'], ['total_requests']),
    ('mart_agency_performance', ['not_null', 'unique'], ['surrogate_key']),
    ('mart_agency_performance', ['between'], ['closure_rate_pct']),
    ('mart_seasonal_patterns', ['not_null', 'unique'], ['surrogate_key'])
), tests AS (
    SELECT table_name, rule_kind, unnest(columns) AS column_name
    FROM (SELECT table_name, unnest(kinds) AS rule_kind, columns FROM listed)
)
SELECT tests.*, coalesce(failed, 0) AS failed, if(failed > 0, 'error', 'pass') AS status
FROM tests LEFT JOIN model_test_failures USING (table_name, rule_kind, column_name)
