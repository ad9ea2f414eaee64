-- The requests that have both a borough and a category.
-- uses: requests
SELECT * FROM requests WHERE borough IS NOT NULL AND complaint_type IS NOT NULL
