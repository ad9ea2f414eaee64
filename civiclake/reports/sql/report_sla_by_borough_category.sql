-- uses: response_hundredths
SELECT borough, complaint_category, round(avg(breach_rate) / 10) / 10 AS sla_breach_rate_pct,
       sum(total_closed_requests)::BIGINT AS total_requests
FROM response_hundredths
GROUP BY ALL
