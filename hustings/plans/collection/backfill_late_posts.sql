-- The posts that a backfill adds.
SELECT account, period, tweet_id, created_at, text, public_metrics.like_count AS like_count
FROM {missed_late_posts} JOIN {latest_copies} USING (tweet_id, created_at)
