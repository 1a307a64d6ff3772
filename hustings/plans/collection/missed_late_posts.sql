-- Fetched posts that the resume rule skips although they are not stored.
SELECT account, period, tweet_id, created_at,
    date_diff('second', date_trunc('second', created_at), newest) AS seconds_behind
FROM {collection_plan}
JOIN {latest_copies}
    ON author_id = account AND created_at >= start_time AND created_at < resume_from
ANTI JOIN {compact_archive} USING (account, period, tweet_id)
