-- uses: line_objects, source_fields
WITH found AS (
    SELECT loaded_at, unnest(json_keys(record)) AS field_name, unnest(json_type(record, '$.*')) AS kind
    FROM line_objects
    UNION ALL BY NAME
    SELECT field_name FROM source_fields
)
SELECT field_name, field_name IN (SELECT field_name FROM source_fields) AS is_declared,
       count(*) FILTER (kind != 'NULL') AS records,
       min(loaded_at) FILTER (kind != 'NULL') AS first_seen,
       max(loaded_at) FILTER (kind != 'NULL') AS last_seen,
       count(*) FILTER (kind IN ('OBJECT', 'ARRAY')) > 0 AS is_nested
FROM found
GROUP BY field_name
