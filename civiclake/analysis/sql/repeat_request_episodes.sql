-- uses: requests
WITH gaps AS (
    SELECT *, created_date > lag(created_date) OVER (PARTITION BY bbl, complaint_type
                                                     ORDER BY created_date) + INTERVAL 24 HOUR AS breaks
    FROM requests
    WHERE bbl IS NOT NULL AND complaint_type IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY bbl, complaint_type ORDER BY created_date)
        AS episode
    FROM gaps
)
SELECT bbl, complaint_type, min(created_date) AS episode_start, max(created_date) AS episode_end,
       count(*) AS total_requests, count(*) FILTER (is_open_ticket) AS open_requests,
       first(unique_key ORDER BY created_date, unique_key) AS first_key
FROM numbered
GROUP BY bbl, complaint_type, episode
HAVING count(*) > 1
