-- uses: mart_complaint_trends
WITH counts AS (
    SELECT borough, complaint_category, (created_year - 2020) * 12 + created_month AS x, total_requests
    FROM mart_complaint_trends
    WHERE created_year BETWEEN 2020 AND 2025
), calendar AS (
    SELECT *, unnest(generate_series(1, 72)) AS x
    FROM (SELECT DISTINCT borough, complaint_category FROM counts)
), series AS (
    SELECT borough, complaint_category, x, coalesce(total_requests, 0) AS y
    FROM calendar LEFT JOIN counts USING (borough, complaint_category, x)
)
SELECT borough, complaint_category, sum(y)::BIGINT AS total_requests,
       (72 * sum(x * y) - sum(x) * sum(y)) / (72 * sum(x * x) - sum(x) * sum(x)) AS slope_per_month,
       1200 * slope_per_month / (sum(y) / 72) AS yearly_growth_pct,
       ['down', 'flat', 'up'][sign(slope_per_month)::INT + 2] AS direction
FROM series
GROUP BY borough, complaint_category
