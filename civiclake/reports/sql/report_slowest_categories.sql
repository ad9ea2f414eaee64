-- uses: response_hundredths
SELECT complaint_category, round(avg(mean_hours) / 10) / 10 AS avg_response_hours,
       round(avg(p95_hours) / 10) / 10 AS p95_response_hours,
       round(avg(breach_rate) / 10) / 10 AS sla_breach_rate_pct,
       sum(total_closed_requests)::BIGINT AS total_requests
FROM response_hundredths
GROUP BY ALL
ORDER BY avg_response_hours DESC, complaint_category
LIMIT 15
