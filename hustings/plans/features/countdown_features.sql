-- Each campaign's aggregates as of each of its last 22 days.
WITH days AS (
    SELECT DISTINCT id_candidat, annee_election, id_twitter, date_premier_tour AS poll,
        unnest(range(22))::INTEGER AS days_before
    FROM {candidacy_view}
    WHERE id_twitter IS NOT NULL AND date_premier_tour IS NOT NULL
)
SELECT id_candidat, annee_election, days_before, poll - days_before AS as_of,
    count(tweet_id) AS nb_tweets,
    coalesce(sum(like_counts), 0)::BIGINT AS sum_likes,
    coalesce(max(like_counts), 0) AS max_likes,
    coalesce(sum(retweet_counts), 0)::BIGINT AS sum_retweets
FROM days
LEFT JOIN {flatten_posts}
    ON author_id = id_twitter AND publication_date BETWEEN poll - 21 AND poll - days_before
GROUP BY ALL
