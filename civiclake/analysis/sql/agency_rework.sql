-- Each delivery is compared with the one before it, without forming versions.
-- uses: cleaned_deliveries
WITH steps AS (
    SELECT agency, complaint_type, is_open_ticket, lag(agency) OVER in_order AS last_agency,
           lag(complaint_type) OVER in_order AS last_type,
           lag(is_open_ticket) OVER in_order AS was_open
    FROM cleaned_deliveries
    WINDOW in_order AS (PARTITION BY unique_key ORDER BY loaded_at NULLS FIRST, row_id)
), events (agency, kind) AS (
    SELECT agency, 'closure' FROM steps WHERE NOT is_open_ticket AND was_open IS NOT FALSE
    UNION ALL SELECT last_agency, 'reopening' FROM steps WHERE is_open_ticket AND NOT was_open
    UNION ALL SELECT last_agency, 'retyping' FROM steps WHERE complaint_type IS DISTINCT FROM last_type
    UNION ALL SELECT last_agency, 'handover' FROM steps WHERE agency IS DISTINCT FROM last_agency
)
SELECT agency, count(*) FILTER (kind = 'closure') AS closures,
       count(*) FILTER (kind = 'reopening') AS reopenings,
       count(*) FILTER (kind = 'retyping') AS retypings,
       count(*) FILTER (kind = 'handover') AS handovers
FROM events
WHERE agency IS NOT NULL
GROUP BY agency
