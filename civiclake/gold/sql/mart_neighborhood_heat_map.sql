-- uses: requests
SELECT borough, community_board, council_district, count(*) AS total_requests,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY borough) AS pct_of_borough
FROM requests
WHERE borough IS NOT NULL
GROUP BY borough, community_board, council_district
