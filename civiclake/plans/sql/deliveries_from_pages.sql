-- Bronze as reloaded from the pages, numbered in the order of page and place.
-- uses: bronze_full_refresh
SELECT *, row_number() OVER (ORDER BY page_id, record_no) AS row_id, false AS in_batch
FROM bronze_full_refresh
