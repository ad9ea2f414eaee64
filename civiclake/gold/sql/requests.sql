-- One row per request, with all that Silver and the fact know about it.
-- Figures are rounded after a single division of whole numbers, which keeps exact halves exact.
-- uses: keyed_deliveries
SELECT *, strftime(created_date, '%Y-%m') AS month FROM keyed_deliveries WHERE is_latest
