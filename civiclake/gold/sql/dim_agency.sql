-- uses: requests
WITH names AS (
    SELECT agency, agency_name, count(*) AS uses FROM requests WHERE agency_name IS NOT NULL GROUP BY ALL
), figures AS (
    SELECT agency, agency_key, count(*) AS total_requests,
           round(1000 * count(*) FILTER (status = 'CLOSED') / count(*)) / 10 AS closure_rate_pct,
           round(sum(seconds) / (360 * count(seconds))) / 10 AS avg_response_hours,
           round(median(seconds) / 360) / 10 AS median_response_hours,
           round(round(quantile_cont(100 * seconds, 0.95)) / 36000) / 10 AS p95_response_hours
    FROM requests
    WHERE agency IS NOT NULL
    GROUP BY ALL
)
SELECT figures.*, coalesce(agency_category, 'Other') AS agency_category,
       coalesce((SELECT first(agency_name ORDER BY uses DESC, agency_name)
                 FROM names WHERE names.agency = figures.agency), agency) AS agency_name,
       CASE WHEN closure_rate_pct < 70 THEN 'NEEDS_IMPROVEMENT' WHEN closure_rate_pct < 85 THEN 'FAIR'
            WHEN closure_rate_pct < 95 THEN 'GOOD' ELSE 'EXCELLENT' END AS performance_tier
FROM figures LEFT JOIN agency_groups USING (agency)
