-- Bronze as loaded from the feed, ordered by line.
-- uses: line_objects as raw_records, loadable_records
SELECT *, line_id AS row_id, false AS in_batch FROM loadable_records
