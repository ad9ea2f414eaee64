-- uses: mart_seasonal_patterns
SELECT season, complaint_category, (created_month + 9) % 12 // 3 + 1 AS sort_order,
       sum(total_requests)::BIGINT AS total_requests
FROM mart_seasonal_patterns
GROUP BY ALL
