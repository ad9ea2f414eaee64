-- uses: deliveries_with_batch as deliveries, mart_complaint_trends
SELECT * FROM mart_complaint_trends
