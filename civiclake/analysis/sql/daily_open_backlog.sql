-- uses: requests
WITH spans AS (
    SELECT agency, created_date::DATE AS opened, closed_date::DATE AS closed, count(*) AS tickets
    FROM requests
    WHERE agency IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT agency, unnest(generate_series(DATE '2020-01-01', DATE '2025-12-31', INTERVAL 1 DAY))::DATE
        AS calendar_day
    FROM (SELECT DISTINCT agency FROM spans)
)
SELECT agency, calendar_day,
       sum(if(opened = calendar_day, tickets, 0))::BIGINT AS opened_requests,
       sum(if(closed = calendar_day, tickets, 0))::BIGINT AS closed_requests,
       sum(if(opened <= calendar_day AND (closed IS NULL OR closed > calendar_day), tickets, 0))::BIGINT
           AS open_backlog
FROM calendar JOIN spans USING (agency)
GROUP BY ALL
