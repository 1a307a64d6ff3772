-- The aggregates of the loaded campaigns, over the loaded posts and the acceptable older ones.
WITH refused AS (SELECT table_name || ':' || row_ref FROM {quarantine_rows}),
kept_posts AS (FROM posts WHERE 'posts:' || file_name || '#' || file_pos NOT IN (FROM refused)),
kept_people AS (FROM candidats WHERE 'candidats:' || id NOT IN (FROM refused)),
kept_candidacies AS (
    FROM affiliation_elections WHERE 'affiliation_elections:' || id NOT IN (FROM refused)
),
added AS MATERIALIZED (
    FROM {load_legacy_posts}
    WHERE tweet_id NOT IN (SELECT id::BIGINT FROM kept_posts)
        AND (author_id IS NULL OR author_id IN (SELECT id_twitter FROM kept_people))
        AND coalesce(length(reply_settings), 0) <= 30 AND coalesce(length(label), 0) <= 10
),
merged AS (
    FROM kept_posts
    UNION ALL BY NAME
    SELECT tweet_id::VARCHAR AS id, content AS text, author_id,
        publication_date || ' 00:00:00+00:00' AS created_at,
        struct_pack(
            retweet_count := retweet_counts, reply_count := reply_counts,
            like_count := like_counts, quote_count := quote_counts
        ) AS public_metrics
    FROM added
),
shares AS (
    SELECT id AS id_candidat, year(publication_date) AS annee_election,
        count(*) AS n_legacy, count(polarity) AS n_scored
    FROM added JOIN kept_people ON author_id = id_twitter
    GROUP BY ALL
)
SELECT id_candidat, annee_election, coalesce(n_legacy, 0) AS n_legacy,
    coalesce(n_scored, 0) AS n_scored, totals.* EXCLUDE (id_candidat, annee_election)
FROM (
    WITH posts AS (FROM merged), candidats AS (FROM kept_people),
        affiliation_elections AS (FROM kept_candidacies)
    FROM {post_aggregates}
) AS totals LEFT JOIN shares USING (id_candidat, annee_election)
