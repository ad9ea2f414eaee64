-- uses: placed_requests
WITH months AS (
    SELECT created_year, created_month, borough, complaint_category, count(*) AS total_requests,
           count(*) - count(closed_date) AS open_requests, count(closed_date) AS closed_requests,
           count(*) FILTER (is_weekend) AS weekend_requests,
           count(*) FILTER (is_after_hours) AS after_hours_requests,
           count(*) FILTER (open_data_channel_type = 'PHONE') AS phone_requests,
           count(*) FILTER (open_data_channel_type = 'ONLINE') AS online_requests,
           count(*) FILTER (open_data_channel_type = 'MOBILE') AS mobile_requests
    FROM placed_requests
    GROUP BY ALL
), with_past AS (
    SELECT *, list(total_requests) OVER (PARTITION BY borough, complaint_category
                                         ORDER BY created_year, created_month ROWS 12 PRECEDING) AS past
    FROM months
)
SELECT * EXCLUDE (past),
       md5(concat_ws('-', created_year, created_month, borough, complaint_category)) AS surrogate_key,
       round(1000 * open_requests / total_requests) / 10 AS open_rate_pct,
       round(1000 * (past[-1] - past[-2]) / past[-2])::BIGINT / 10 AS mom_change_pct,
       round(1000 * (past[-1] - past[-13]) / past[-13])::BIGINT / 10 AS yoy_change_pct,
       round(10 * list_avg([past[-1], past[-2], past[-3]])) / 10 AS rolling_3m_avg
FROM with_past
