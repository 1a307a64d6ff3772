-- Each target's newest post, its window, and the time from which to go on.
WITH names AS {archive_names},
marks AS (
    SELECT account, period, max(posted_at) AS newest
    FROM {parsed_records} JOIN names USING (file_name)
    GROUP BY ALL
),
listed AS (SELECT DISTINCT account, period, true AS found FROM archive_files NATURAL JOIN names)
SELECT account, period, found IS NOT NULL AS has_archive, newest, start_time, end_time,
    if(start_time < newest AND newest < end_time, newest + INTERVAL 1 SECOND, start_time)
        AS resume_from
FROM (SELECT DISTINCT * FROM collection_targets)
LEFT JOIN listed USING (account, period)
LEFT JOIN marks USING (account, period)
LEFT JOIN collection_windows USING (period)
WHERE account IN (SELECT id_twitter FROM candidats)
