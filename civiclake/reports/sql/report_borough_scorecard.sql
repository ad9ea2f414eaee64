-- uses: requests
SELECT borough, count(*) AS total_requests,
       round(sum(seconds) / (360 * count(seconds))) / 10 AS avg_response_hours,
       round(median(seconds) / 360) / 10 AS median_response_hours,
       round(1000 * count(*) FILTER (is_open_ticket) / count(*)) / 10 AS open_rate_pct,
       round(1000 * count(*) FILTER (status = 'CLOSED') / count(*)) / 10 AS closure_rate_pct,
       count(DISTINCT complaint_type) AS unique_complaint_types
FROM requests
WHERE borough IS NOT NULL
GROUP BY borough
