-- How many checks each layer's suite has, and how many of them fail.
-- uses: quality_bronze_suite, quality_silver_suite, quality_gold_suite
SELECT place, layer, count(*)::INT AS checks, (count(*) FILTER (NOT passed))::INT AS failures
FROM (
    SELECT 1 AS place, 'bronze' AS layer, passed FROM quality_bronze_suite
    UNION ALL SELECT 2, 'silver', passed FROM quality_silver_suite
    UNION ALL SELECT 3, 'gold', passed FROM quality_gold_suite
)
GROUP BY ALL
