-- uses: ranked_deliveries
SELECT * EXCLUDE (in_batch, seconds, is_latest, was_stored) FROM ranked_deliveries WHERE is_latest
