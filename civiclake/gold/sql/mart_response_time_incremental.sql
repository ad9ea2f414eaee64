-- uses: deliveries_with_batch as deliveries, mart_response_time
SELECT * FROM mart_response_time
