-- uses: placed_requests
SELECT month, count(*) FILTER (open_data_channel_type = 'PHONE') AS phone,
       count(*) FILTER (open_data_channel_type = 'ONLINE') AS online,
       count(*) FILTER (open_data_channel_type = 'MOBILE') AS mobile
FROM placed_requests
GROUP BY month
