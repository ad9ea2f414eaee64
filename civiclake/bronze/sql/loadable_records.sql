-- The typed records that have a key and a creation time.
-- uses: typed_records
SELECT * EXCLUDE (record)
FROM typed_records
WHERE unique_key IS NOT NULL AND created_date IS NOT NULL
