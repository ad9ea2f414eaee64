-- uses: deliveries_with_batch as deliveries, gold_summary
SELECT * FROM gold_summary
