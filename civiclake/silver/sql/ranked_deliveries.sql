-- Cleaned deliveries, marking each request's latest overall and its latest before the batch.
-- uses: cleaned_deliveries
SELECT *,
       row_number() OVER (PARTITION BY unique_key
                          ORDER BY loaded_at DESC NULLS LAST, row_id DESC, in_batch) = 1 AS is_latest,
       row_number() OVER (PARTITION BY unique_key, in_batch
                          ORDER BY loaded_at DESC NULLS LAST, row_id DESC) = 1
           AND NOT in_batch AS was_stored
FROM cleaned_deliveries
