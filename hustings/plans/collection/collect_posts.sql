-- The archive after a collection run.
WITH stored AS (SELECT * EXCLUDE n_copies FROM {compact_archive}),
accepted AS (
    SELECT account, period, tweet_id, created_at, text, public_metrics.like_count AS like_count
    FROM {collection_plan}
    JOIN {latest_copies} ON author_id = account AND created_at BETWEEN resume_from AND end_time
)
SELECT accepted.*, if(stored.tweet_id IS NULL, 'new', 'refetched') AS origin
FROM accepted LEFT JOIN stored USING (account, period, tweet_id)
UNION ALL
SELECT *, 'stored' FROM stored ANTI JOIN accepted USING (account, period, tweet_id)
