-- Statistics of all four counters in each window of a campaign that holds a post.
SELECT id_candidat, annee_election, w AS window_name, metric, count(*) AS n_posts,
    count(value) AS n_values, sum(value)::BIGINT AS total, max(value) AS maximum, avg(value) AS mean
FROM (
    SELECT *, unnest(['likes', 'retweets', 'replies', 'quotes']) AS metric,
        unnest([like_counts, retweet_counts, reply_counts, quote_counts]) AS value
    FROM {window_posts}
)
GROUP BY ALL
