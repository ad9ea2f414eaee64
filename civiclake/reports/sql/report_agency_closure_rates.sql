-- uses: dim_agency
SELECT agency, agency_category, closure_rate_pct
FROM dim_agency
ORDER BY closure_rate_pct DESC, agency
LIMIT 20
