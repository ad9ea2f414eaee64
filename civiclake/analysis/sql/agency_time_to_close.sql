-- uses: requests
WITH waits AS (
    SELECT agency, TIMESTAMP '2025-12-24 06:00:00' AS as_of, (closed_date <= as_of) IS TRUE AS is_closed,
           ceil((epoch_us(if(is_closed, closed_date, as_of)) - epoch_us(created_date))
                // 1000000 / 3600)::BIGINT AS waited
    FROM requests
    WHERE agency IS NOT NULL AND created_date <= as_of
), steps AS (
    SELECT *, row_number() OVER (PARTITION BY agency ORDER BY waited DESC, is_closed) AS waiting
    FROM waits
), curve AS (
    SELECT *, product(1 - is_closed::INT / waiting)
                  OVER (PARTITION BY agency ORDER BY waiting DESC) AS still_open
    FROM steps
)
SELECT agency, count(*) AS total_requests, count(*) FILTER (NOT is_closed) AS open_requests,
       min(waited) FILTER (round(still_open, 9) <= 0.5) AS median_hours,
       min(waited) FILTER (round(still_open, 9) <= 0.1) AS p90_hours,
       round(100 - 100 * coalesce(min(still_open) FILTER (waited <= 72), 1), 6) AS closed_in_time_pct
FROM curve
GROUP BY agency
