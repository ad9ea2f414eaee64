-- uses: requests
WITH counted AS (
    SELECT *, count(complaint_type) OVER (PARTITION BY borough, community_board, complaint_type) AS uses
    FROM requests
    WHERE borough IS NOT NULL
)
SELECT borough, community_board, location_key,
       try_cast(regexp_extract(community_board, '^\d+') AS INT) AS cb_number,
       count(*) AS total_requests, count(DISTINCT complaint_type) AS unique_complaint_types,
       round(sum(seconds) / (360 * count(seconds))) / 10 AS avg_response_hours,
       round(1000 * count(*) FILTER (is_open_ticket) / count(*)) / 10 AS open_ticket_rate_pct,
       first(complaint_type ORDER BY uses DESC, complaint_type) AS top_complaint_type,
       round(median(round(latitude * 1e12)) / 1e6) / 1e6 AS centroid_lat,
       round(median(round(longitude * 1e12)) / 1e6) / 1e6 AS centroid_lon
FROM counted
GROUP BY borough, community_board, location_key
