-- uses: placed_requests
WITH counts AS (
    SELECT borough, complaint_category, date_trunc('month', created_date) AS start, count(*) AS found
    FROM placed_requests
    GROUP BY ALL
), calendar AS (
    SELECT borough, complaint_category,
           unnest(generate_series(min(start), max(start), INTERVAL 1 MONTH)) AS start
    FROM counts
    GROUP BY borough, complaint_category
), series AS (
    SELECT *, list(coalesce(found, 0)) OVER (PARTITION BY borough, complaint_category
                                             ORDER BY start ROWS 12 PRECEDING) AS past
    FROM calendar LEFT JOIN counts USING (borough, complaint_category, start)
)
SELECT year(start)::INT AS created_year, month(start)::INT AS created_month, borough,
       complaint_category, past[-1] AS total_requests,
       100 * (past[-1] - past[-2]) / nullif(past[-2], 0) AS mom_change_pct,
       100 * (past[-1] - past[-13]) / nullif(past[-13], 0) AS yoy_change_pct,
       list_avg([past[-1], past[-2], past[-3]]) AS rolling_3m_avg
FROM series
