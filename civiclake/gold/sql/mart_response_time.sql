-- uses: placed_requests
SELECT created_year, created_month, borough, complaint_category,
       md5(concat_ws('-', created_year, created_month, borough, complaint_category)) AS surrogate_key,
       count(*) AS total_closed_requests,
       round(sum(seconds) / (36 * count(*))) / 100 AS avg_response_hours,
       round(median(seconds) / 36) / 100 AS median_response_hours,
       round(quantile_cont(seconds, 0.25) / 36) / 100 AS p25_response_hours,
       round(quantile_cont(seconds, 0.75) / 36) / 100 AS p75_response_hours,
       round(round(quantile_cont(100 * seconds, 0.95)) / 3600) / 100 AS p95_response_hours,
       min(response_hours) AS min_response_hours, max(response_hours) AS max_response_hours,
       round(1000 * count(*) FILTER (response_hours > 72) / count(*)) / 10 AS sla_breach_rate_pct,
       count(*) FILTER (response_time_bucket = 'SAME_DAY') AS bucket_same_day,
       count(*) FILTER (response_time_bucket = 'WITHIN_3_DAYS') AS bucket_3_days,
       count(*) FILTER (response_time_bucket = 'WITHIN_1_WEEK') AS bucket_1_week,
       count(*) FILTER (response_time_bucket = 'WITHIN_1_MONTH') AS bucket_1_month,
       count(*) FILTER (response_time_bucket = 'OVER_1_MONTH') AS bucket_over_1_month
FROM placed_requests
WHERE NOT is_open_ticket
GROUP BY ALL
