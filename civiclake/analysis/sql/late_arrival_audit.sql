WITH loads AS (
    SELECT DISTINCT row_id, unique_key, created_date, loaded_at::DATE AS load_day,
           min(loaded_at::DATE) OVER (PARTITION BY unique_key) AS first_day
    FROM service_requests
    WHERE loaded_at IS NOT NULL
), days AS (
    SELECT load_day, max(created_date) AS newest FROM loads GROUP BY load_day
), marks AS (
    SELECT load_day,
           (SELECT max(newest) FROM days AS earlier WHERE earlier.load_day < days.load_day) AS cursor_mark
    FROM days
)
SELECT load_day, cursor_mark, count(*) AS total_rows,
       count(*) FILTER (cursor_mark IS NULL OR created_date > cursor_mark) AS new_rows,
       count(*) FILTER (created_date BETWEEN cursor_mark - INTERVAL 1 HOUR AND cursor_mark) AS overlap_rows,
       count(*) FILTER (created_date < cursor_mark - INTERVAL 1 HOUR) AS late_rows,
       count(DISTINCT unique_key)
           FILTER (created_date < cursor_mark - INTERVAL 1 HOUR AND load_day = first_day) AS late_new_keys
FROM loads JOIN marks USING (load_day)
GROUP BY ALL
