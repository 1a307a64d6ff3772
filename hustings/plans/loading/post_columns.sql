-- The post table's columns of the relation `chosen`.
SELECT
    tweet_id,
    author_id,
    posted_at::DATE AS publication_date,
    public_metrics.like_count AS like_counts,
    public_metrics.reply_count AS reply_counts,
    public_metrics.retweet_count AS retweet_counts,
    public_metrics.quote_count AS quote_counts,
    reply_settings,
    possibly_sensitive,
    text AS content
FROM chosen
