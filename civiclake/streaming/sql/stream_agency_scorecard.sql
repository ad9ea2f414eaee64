-- uses: requests
SELECT agency, count(*) AS total_requests, count(*) - count(closed_date) AS open_requests,
       count(closed_date) AS closed_requests,
       count(*) FILTER (is_open_ticket AND due_date < TIMESTAMP '2026-01-01') AS overdue_requests,
       count(*) FILTER (response_hours > 72) AS sla_breaches,
       sum(seconds) / (3600 * count(seconds)) AS avg_response_hours
FROM requests
WHERE agency IS NOT NULL
GROUP BY agency
