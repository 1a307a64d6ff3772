-- The archive with each post once per account and period.
SELECT account, period, tweet_id, posted_at AS created_at, text,
    public_metrics.like_count AS like_count, count(*) OVER copies AS n_copies
FROM {parsed_records} JOIN {archive_names} USING (file_name)
WHERE tweet_id IS NOT NULL
WINDOW copies AS (PARTITION BY account, period, tweet_id)
QUALIFY row_number() OVER (copies ORDER BY file_name, file_pos) = 1
