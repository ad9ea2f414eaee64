-- uses: typed_records
WITH fields AS (
    SELECT unnest(['created_date', 'closed_date', 'due_date', 'resolution_action_updated_date'])
        AS field_name
), times AS (
    SELECT field_name, json_extract_string(record, field_name) AS raw, parsed
    FROM typed_records
    UNPIVOT INCLUDE NULLS (
        parsed FOR field_name IN (created_date, closed_date, due_date, resolution_action_updated_date))
)
SELECT field_name, count(raw) AS evaluated,
       count(*) FILTER (raw = strftime(parsed, '%Y-%m-%dT%H:%M:%S')) AS strict_values,
       count(parsed) - strict_values AS variant_values, evaluated - count(parsed) AS unparsable_values,
       strict_values >= 0.95 * evaluated AS passed
FROM fields LEFT JOIN times USING (field_name)
GROUP BY field_name
