-- uses: requests
WITH counted AS (
    SELECT * FROM requests WHERE borough IS NOT NULL AND community_board IS NOT NULL
), boards AS (
    SELECT borough, community_board, count(*) AS total_requests,
           count(*) FILTER (is_open_ticket) AS open_requests,
           100 * open_requests / total_requests AS open_rate_pct
    FROM counted
    GROUP BY borough, community_board
)
SELECT *,
       (SELECT 100 * count(*) FILTER (is_open_ticket) / count(*) FROM counted
        WHERE counted.borough = own.borough) AS borough_open_rate_pct,
       (SELECT 1 + count(*) FROM boards WHERE boards.open_rate_pct > own.open_rate_pct)::INT AS city_rank,
       (SELECT 1 + count(*) FROM boards
        WHERE boards.open_rate_pct > own.open_rate_pct AND boards.borough = own.borough)::INT AS borough_rank
FROM boards AS own
