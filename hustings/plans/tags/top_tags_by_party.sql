-- Each party's ten most used hashtags per election year.
WITH counts AS (
    SELECT annee_election, nom_derniere_election, tag,
        count(DISTINCT tweet_id) AS n_posts, count(DISTINCT author_id) AS n_accounts
    FROM {candidacy_view}
    JOIN {flatten_posts} ON author_id = id_twitter AND year(publication_date) = annee_election
    JOIN {tag_uses} USING (tweet_id)
    WHERE nom_derniere_election IS NOT NULL
    GROUP BY ALL
)
SELECT annee_election, nom_derniere_election,
    row_number() OVER (
        PARTITION BY annee_election, nom_derniere_election ORDER BY n_posts DESC, tag
    )::INTEGER AS tag_rank,
    tag, n_posts, n_accounts
FROM counts
QUALIFY tag_rank <= 10
