-- uses: requests
WITH cells AS (
    SELECT complaint_category, created_hour, created_dow, created_month,
           dayname(created_date) AS day_name, monthname(created_date) AS month_name,
           ['Winter', 'Spring', 'Summer', 'Fall'][created_month % 12 // 3 + 1] AS season,
           count(*) AS total_requests
    FROM requests
    WHERE complaint_type IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       md5(concat_ws('-', complaint_category, created_hour, created_dow, created_month)) AS surrogate_key,
       round(100000 * total_requests / sum(total_requests) OVER category) / 1000 AS pct_of_category,
       round(1000 * total_requests * count(*) OVER weekday / sum(total_requests) OVER weekday) / 10
           AS hourly_index
FROM cells
WINDOW category AS (PARTITION BY complaint_category),
       weekday AS (PARTITION BY complaint_category, created_dow)
