-- uses: requests
SELECT response_time_bucket,
       list_position(['SAME_DAY', 'WITHIN_3_DAYS', 'WITHIN_1_WEEK', 'WITHIN_1_MONTH', 'OVER_1_MONTH'],
                     response_time_bucket) AS sort_order,
       count(*) AS requests, round(1000 * count(*) / sum(count(*)) OVER ()) / 10 AS pct
FROM requests
WHERE NOT is_open_ticket
GROUP BY response_time_bucket
