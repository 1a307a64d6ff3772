-- Each target's posts after a collection run, and those of them that the following load stores.
WITH merged AS {records_after_collection},
loaded AS (
    SELECT id::BIGINT AS loaded_id, public_metrics.like_count AS likes
    FROM merged
    WHERE file_name || '#' || file_pos NOT IN (
        WITH posts AS (FROM merged) SELECT row_ref FROM {quarantine_rows} WHERE table_name = 'posts'
    )
),
counted AS (
    SELECT account, period, start_time, end_time, count(tweet_id) AS n_posts,
        count(*) FILTER (origin = 'new') AS n_new, greatest(max(newest), max(created_at)) AS latest,
        count(loaded_id) AS n_loaded, coalesce(sum(likes), 0)::BIGINT AS sum_likes
    FROM {collection_plan} LEFT JOIN {collect_posts} USING (account, period)
    LEFT JOIN loaded ON loaded_id = tweet_id
    GROUP BY account, period, start_time, end_time
)
SELECT account, period, n_posts, n_new, latest AS newest,
    if(start_time < latest AND latest < end_time, latest + INTERVAL 1 SECOND, start_time)
        AS resume_from,
    n_loaded, sum_likes
FROM counted
