-- uses: response_hundredths
SELECT borough, round(avg(median_hours) / 10) / 10 AS median_response_hours,
       round(avg(mean_hours) / 10) / 10 AS avg_response_hours,
       round(avg(p95_hours) / 10) / 10 AS p95_response_hours,
       round(avg(breach_rate) / 10) / 10 AS sla_breach_rate_pct
FROM response_hundredths
GROUP BY ALL
