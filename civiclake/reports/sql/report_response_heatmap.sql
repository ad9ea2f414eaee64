-- uses: response_hundredths
SELECT borough, complaint_category, round(avg(mean_hours) / 10) / 10 AS avg_response_hours
FROM response_hundredths
GROUP BY ALL
