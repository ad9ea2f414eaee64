-- uses: requests
SELECT complaint_type, complaint_type_key, lower(complaint_type) AS complaint_type_display,
       complaint_category, count(*) AS total_requests,
       10 * (rank() OVER (ORDER BY count(*)) - 1) > 9 * (count(*) OVER () - 1) AS is_high_volume_type
FROM requests
WHERE complaint_type IS NOT NULL
GROUP BY complaint_type, complaint_type_key, complaint_category
