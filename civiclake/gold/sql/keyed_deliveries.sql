-- Cleaned deliveries with the keys, the bucket and the category that Gold gives them.
-- uses: ranked_deliveries
SELECT * EXCLUDE (null_part), md5(unique_key) AS fact_key,
       md5(coalesce(complaint_type, null_part)) AS complaint_type_key,
       md5(coalesce(agency, null_part)) AS agency_key,
       md5(coalesce(borough, null_part) || '-' || coalesce(community_board, null_part)) AS location_key,
       CASE WHEN response_hours > 720 THEN 'OVER_1_MONTH'
            WHEN response_hours > 168 THEN 'WITHIN_1_MONTH'
            WHEN response_hours > 72 THEN 'WITHIN_1_WEEK'
            WHEN response_hours > 24 THEN 'WITHIN_3_DAYS'
            WHEN response_hours >= 0 THEN 'SAME_DAY' END AS response_time_bucket,
       CASE WHEN complaint_type IS NOT NULL THEN coalesce(
           (SELECT arg_min(rule.complaint_category, priority)
            FROM category_rules AS rule WHERE contains(complaint_type, match_text)),
           'Other') END AS complaint_category
FROM (SELECT *, '_dbt_utils_surrogate_key_null_' AS null_part FROM ranked_deliveries)
