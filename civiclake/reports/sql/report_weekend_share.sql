-- uses: placed_requests
SELECT complaint_category, count(*) FILTER (is_weekend) AS weekend_total,
       count(*) FILTER (NOT is_weekend) AS weekday_total,
       round(1000 * weekend_total / count(*)) / 10 AS weekend_pct
FROM placed_requests
GROUP BY complaint_category
