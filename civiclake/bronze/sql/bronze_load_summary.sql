-- uses: page_bodies, typed_records
WITH page_counts AS (
    SELECT fetched_at::DATE AS fetch_day, count(*) AS pages,
           sum(copies - 1)::BIGINT AS repeated_pages,
           count(*) FILTER (records IS NULL) AS bad_pages
    FROM page_bodies
    GROUP BY ALL
), outcomes AS (
    SELECT loaded_at::DATE AS fetch_day, created_date,
           CASE WHEN unique_key IS NULL OR created_date IS NULL THEN 'rejected'
                WHEN year(created_date) < 2020 THEN 'skipped' ELSE 'loaded' END AS outcome,
           list_count(json_extract_string(record, [
               'created_date', 'closed_date', 'due_date', 'resolution_action_updated_date',
               'latitude', 'longitude', 'council_district', 'police_precinct']))
           - list_count([created_date, closed_date, due_date, resolution_action_updated_date])
           - list_count([latitude, longitude, council_district, police_precinct]) AS nulled
    FROM typed_records
)
SELECT fetch_day, pages, repeated_pages, bad_pages, count(outcome) AS records,
       count(*) FILTER (outcome = 'rejected') AS rejected_records,
       count(*) FILTER (outcome = 'skipped') AS skipped_records,
       count(*) FILTER (outcome = 'loaded') AS loaded_records,
       coalesce(sum(nulled) FILTER (outcome = 'loaded'), 0)::BIGINT AS nulled_values,
       max(created_date) FILTER (outcome = 'loaded') AS max_created_date
FROM page_counts LEFT JOIN outcomes USING (fetch_day)
GROUP BY ALL
