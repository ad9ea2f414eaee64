-- uses: placed_requests
WITH closed AS (
    SELECT *, median(seconds) OVER (PARTITION BY complaint_type) AS city_median
    FROM placed_requests
    WHERE NOT is_open_ticket
)
SELECT borough, complaint_type, count(*) AS closed_requests,
       sum(seconds) / (3600 * count(*)) AS avg_response_hours,
       median(seconds) / 3600 AS median_response_hours,
       round(quantile_cont(100 * seconds, 0.95)) / 100 / 3600 AS p95_response_hours,
       city_median / 3600 AS city_median_hours,
       median(seconds) / nullif(city_median, 0) AS median_ratio
FROM closed
GROUP BY borough, complaint_type, city_median
