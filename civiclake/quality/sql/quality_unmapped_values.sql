-- uses: standardized_deliveries
WITH latest AS (
    SELECT * FROM standardized_deliveries
    QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY loaded_at DESC NULLS LAST, row_id DESC) = 1
), uncovered AS (
    SELECT 'borough' AS field_name, borough AS field_value, created_date FROM latest
    WHERE borough NOT IN ('MANHATTAN', 'BRONX', 'BROOKLYN', 'QUEENS', 'STATEN ISLAND')
    UNION ALL
    SELECT 'status', status, created_date FROM latest
    WHERE status NOT IN ('OPEN', 'CLOSED', 'ASSIGNED', 'PENDING', 'IN_PROGRESS', 'DRAFT',
                         'EMAIL_SENT', 'MORE_INFO_REQUESTED')
    UNION ALL
    SELECT 'agency', agency, created_date FROM latest ANTI JOIN agency_groups USING (agency)
    UNION ALL
    SELECT 'complaint_type', complaint_type, created_date
    FROM latest ANTI JOIN category_rules ON contains(complaint_type, match_text)
)
SELECT field_name, field_value, count(*) AS total_requests, min(created_date) AS first_created,
       max(created_date) AS last_created
FROM uncovered
WHERE field_value IS NOT NULL
GROUP BY ALL
