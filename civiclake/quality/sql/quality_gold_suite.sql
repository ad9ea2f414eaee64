-- uses: fact_requests
WITH checks AS (
    SELECT unnest([
        ('row_count', '*', 1, (count(*) >= 1000)::BIGINT, 1.0),
        ('not_null', 'fact_key', count(*), count(fact_key), 1.0),
        ('not_null', 'unique_key', count(*), count(unique_key), 1.0),
        ('not_null', 'refreshed_at', count(*), count(*), 1.0),
        ('not_null', 'complaint_type_key', count(*), count(complaint_type_key), 0.99),
        ('not_null', 'agency_key', count(*), count(agency_key), 0.99),
        ('unique', 'fact_key', count(fact_key), count(DISTINCT fact_key), 1.0),
        ('unique', 'unique_key', count(unique_key), count(DISTINCT unique_key), 1.0),
        ('between', 'response_hours', count(response_hours),
            count(*) FILTER (response_hours BETWEEN 0 AND 175200), 1.0),
        ('in_set', 'response_time_bucket', count(response_time_bucket),
            count(*) FILTER (response_time_bucket IN ('SAME_DAY', 'WITHIN_3_DAYS', 'WITHIN_1_WEEK',
                                                      'WITHIN_1_MONTH', 'OVER_1_MONTH')), 1.0)
    ]) AS found
    FROM fact_requests
)
SELECT found[1] AS rule_kind, found[2] AS column_name, found[3] AS evaluated,
       found[3] - found[4] AS failed, found[4] >= found[5] * found[3] AS passed
FROM checks
