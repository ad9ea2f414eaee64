-- Every record of the good pages, still as JSON.
-- uses: page_bodies
SELECT page_id, generate_subscripts(records, 1)::INT AS record_no, fetched_at AS loaded_at,
       unnest(records) AS record
FROM page_bodies
