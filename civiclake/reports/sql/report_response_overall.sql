-- uses: requests
SELECT round(sum(seconds) / (360 * count(*))) / 10 AS mean_hours,
       round(median(seconds) / 360) / 10 AS median_hours,
       round(quantile_cont(seconds, 0.25) / 360) / 10 AS p25_hours,
       round(quantile_cont(seconds, 0.75) / 360) / 10 AS p75_hours,
       round(round(quantile_cont(100 * seconds, 0.95)) / 36000) / 10 AS p95_hours,
       round(1000 * sum((response_hours <= 24)::INT) / count(*)) / 10 AS same_day_pct,
       round(1000 * sum((response_hours > 72)::INT) / count(*)) / 10 AS sla_breach_pct
FROM requests
WHERE NOT is_open_ticket
