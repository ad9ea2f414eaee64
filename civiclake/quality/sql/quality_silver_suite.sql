-- uses: requests
WITH checks AS (
    SELECT unnest([
        ('row_count', '*', 1, least(count(*), 1), 1.0),
        ('not_null', 'unique_key', count(*), count(unique_key), 1.0),
        ('not_null', 'created_date', count(*), count(created_date), 1.0),
        ('not_null', 'is_open_ticket', count(*), count(is_open_ticket), 1.0),
        ('not_null', 'has_valid_geo', count(*), count(has_valid_geo), 1.0),
        ('not_null', 'cleaned_at', count(*), count(*), 1.0),
        ('not_null', 'borough', count(*), count(borough), 0.95),
        ('not_null', 'agency', count(*), count(agency), 0.99),
        ('not_null', 'complaint_type', count(*), count(complaint_type), 0.99),
        ('unique', 'unique_key', count(unique_key), count(DISTINCT unique_key), 1.0),
        ('between', 'created_date', count(*), count(*) FILTER (created_year >= 2020), 0.99),
        ('between', 'latitude', count(latitude),
            count(*) FILTER (latitude BETWEEN 40.4 AND 40.95), 0.99),
        ('between', 'longitude', count(longitude),
            count(*) FILTER (longitude BETWEEN -74.3 AND -73.7), 0.99),
        ('between', 'response_hours', count(seconds), count(*) FILTER (seconds >= 0), 1.0),
        ('between', 'created_month', count(*), count(*) FILTER (created_month BETWEEN 1 AND 12), 1.0),
        ('between', 'created_dow', count(*), count(*) FILTER (created_dow BETWEEN 0 AND 6), 1.0),
        ('in_set', 'borough', count(borough), count(*) FILTER (
            borough IN ('MANHATTAN', 'BRONX', 'BROOKLYN', 'QUEENS', 'STATEN ISLAND')), 0.95),
        ('in_set', 'status', count(status), count(*) FILTER (status IN ('OPEN', 'CLOSED', 'ASSIGNED',
            'PENDING', 'IN_PROGRESS', 'DRAFT', 'EMAIL_SENT', 'MORE_INFO_REQUESTED')), 0.99),
        ('in_set', 'created_year', count(*), count(*) FILTER (created_year BETWEEN 2020 AND 2026), 1.0)
    ]) AS found
    FROM requests
)
SELECT found[1] AS rule_kind, found[2] AS column_name, found[3] AS evaluated,
       found[3] - found[4] AS failed, found[4] >= found[5] * found[3] AS passed
FROM checks
