-- Records per file and day.
SELECT file_name, posted_at::DATE AS post_date, count(*) AS n_records
FROM {parsed_records}
WHERE posted_at IS NOT NULL
GROUP BY ALL
