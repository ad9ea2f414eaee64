-- uses: deliveries_with_batch as deliveries, keyed_deliveries
SELECT stage, complaint_category,
       CASE WHEN agency IS NOT NULL THEN coalesce(agency_category, 'Other') END AS agency_category,
       borough, count(*) AS total_requests, count(*) FILTER (is_open_ticket) AS open_requests,
       avg(response_hours) AS avg_response_hours, count(DISTINCT bbl) AS distinct_lots
FROM (
    SELECT 'before' AS stage, * FROM keyed_deliveries WHERE was_stored
    UNION ALL SELECT 'after', * FROM keyed_deliveries WHERE is_latest
)
LEFT JOIN agency_groups USING (agency)
GROUP BY 1, 2, 3, 4
