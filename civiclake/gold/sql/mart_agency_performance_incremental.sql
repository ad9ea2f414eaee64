-- uses: deliveries_with_batch as deliveries, mart_agency_performance
SELECT * FROM mart_agency_performance
