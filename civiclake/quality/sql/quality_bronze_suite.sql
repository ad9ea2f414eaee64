-- uses: deliveries
WITH keyed AS (
    SELECT *, count(*) OVER (PARTITION BY unique_key) AS copies FROM deliveries
), checks (rule_kind, column_name, evaluated, failed, mostly) AS (
    SELECT 'row_count', '*', 1, (count(*) < 1)::BIGINT, 1.0 FROM keyed
    UNION ALL
    SELECT 'exists', unnest(['unique_key', 'created_date', 'complaint_type', 'agency', 'borough',
                             'status']), 1, 0, 1.0
    UNION ALL SELECT 'not_null', 'unique_key', count(*), count(*) - count(unique_key), 1.0 FROM keyed
    UNION ALL SELECT 'not_null', 'created_date', count(*), count(*) - count(created_date), 0.99 FROM keyed
    UNION ALL SELECT 'not_null', 'agency', count(*), count(*) - count(agency), 0.99 FROM keyed
    UNION ALL
    SELECT 'not_null', 'complaint_type', count(*), count(*) - count(complaint_type), 0.99 FROM keyed
    UNION ALL
    SELECT 'unique', 'unique_key', count(unique_key), count(unique_key) FILTER (copies > 1), 0.99
    FROM keyed
    UNION ALL
    SELECT 'length', 'unique_key', count(unique_key),
           count(*) FILTER (length(unique_key) NOT BETWEEN 1 AND 50), 1.0
    FROM keyed
    UNION ALL
    SELECT 'in_set', 'borough', count(borough), count(*) FILTER (borough NOT IN (
               'Manhattan', 'Bronx', 'Brooklyn', 'Queens', 'Staten Island', 'Unspecified')), 0.95
    FROM keyed
)
SELECT * EXCLUDE (mostly), evaluated - failed >= mostly * evaluated AS passed FROM checks
