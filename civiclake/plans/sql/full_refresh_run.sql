-- uses: deliveries_from_pages as deliveries, gold_full_build, layer_verdicts
SELECT table_name, row_count, failures AS failed_checks
FROM (
    SELECT table_name, row_count FROM gold_full_build
    UNION ALL SELECT 'bronze', count(*) FROM deliveries
    UNION ALL SELECT 'silver', count(*) FROM requests
)
LEFT JOIN layer_verdicts ON layer = replace(table_name, 'fact_requests', 'gold')
