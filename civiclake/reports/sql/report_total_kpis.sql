-- uses: requests
SELECT format('{:,}', count(*)) AS total_requests,
       format('{:,}', count(*) FILTER (is_open_ticket)) AS open_tickets,
       format('{:.1f}h', round(sum(seconds) / (360 * count(seconds))) / 10) AS avg_response_hours,
       format('{:.1f}%', round(1000 * count(*) FILTER (status = 'CLOSED') / nullif(count(*), 0)) / 10)
           AS closure_rate
FROM requests
