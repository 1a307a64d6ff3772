-- Size and time span of every JSON file.
SELECT file_name, count(file_pos) AS n_records, min(posted_at) AS oldest, max(posted_at) AS newest,
    count(DISTINCT posted_at::DATE) AS active_days
FROM archive_files LEFT JOIN {parsed_records} USING (file_name)
WHERE ends_with(file_name, '.json')
GROUP BY file_name
