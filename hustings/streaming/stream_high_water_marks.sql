-- Each target's mark once all pages have landed.
WITH marks AS (
    SELECT account, period, start_time, end_time, count(DISTINCT id) AS n_seen,
        greatest(max(newest), max(created_at)) AS newest
    FROM {collection_plan}
    LEFT JOIN fetched_posts ON author_id = account AND created_at BETWEEN start_time AND end_time
    GROUP BY ALL
)
SELECT account, period, n_seen, newest,
    if(start_time < newest AND newest < end_time, newest + INTERVAL 1 SECOND, start_time)
        AS resume_from
FROM marks
