-- uses: placed_requests
WITH aged AS (
    SELECT complaint_category, (SELECT max(created_year) FROM placed_requests) - created_year AS age
    FROM placed_requests
)
SELECT complaint_category, count(*) FILTER (age = 0) AS current_year_total,
       count(*) FILTER (age = 1) AS prior_year_total,
       round(1000 * (current_year_total - prior_year_total) / nullif(prior_year_total, 0))::BIGINT / 10
           AS yoy_change_pct
FROM aged
GROUP BY complaint_category
