-- uses: deliveries_with_batch as deliveries, keyed_deliveries
WITH links AS (
    SELECT is_latest, was_stored,
           unnest(['dim_complaint_type', 'dim_agency', 'dim_location']) AS dimension_name,
           unnest([complaint_type_key, agency_key, location_key]) AS key,
           unnest([complaint_type IS NULL, agency IS NULL, borough IS NULL]) AS left_out
    FROM keyed_deliveries
    UNION ALL BY NAME
    SELECT unnest(['dim_complaint_type', 'dim_agency', 'dim_location']) AS dimension_name
), keys AS (
    SELECT dimension_name, left_out, bool_or(was_stored) AND NOT left_out AS is_member,
           unnest(['full_build', 'fact_ahead']) AS stage,
           unnest([count(*) FILTER (was_stored), count(*) FILTER (is_latest)]) AS uses
    FROM links
    GROUP BY dimension_name, key, left_out
)
SELECT stage, dimension_name, sum(uses)::BIGINT AS fact_rows,
       coalesce(sum(uses) FILTER (left_out), 0)::BIGINT AS expected_unmatched,
       coalesce(sum(uses) FILTER (NOT left_out AND NOT is_member), 0)::BIGINT AS orphan_rows,
       count(*) FILTER (NOT left_out AND NOT is_member AND uses > 0) AS orphan_keys,
       count(*) FILTER (is_member AND uses = 0) AS unused_members, orphan_rows = 0 AS passed
FROM keys
GROUP BY stage, dimension_name
