-- Seats and campaign activity per election and party.
WITH candidacies AS {candidacy_view},
seats AS (
    SELECT annee_election, nom_derniere_election, count(*) AS n_candidacies,
        count(*) FILTER (resultat_election) AS n_winners, count(DISTINCT id_twitter) AS n_accounts
    FROM candidacies
    GROUP BY ALL
),
party_posts AS (
    SELECT DISTINCT annee_election AS annee, nom_derniere_election AS party,
        tweet_id, like_counts, retweet_counts
    FROM candidacies JOIN {flatten_posts} ON author_id = id_twitter
    WHERE publication_date BETWEEN date_premier_tour - 21 AND date_premier_tour
)
SELECT seats.*, count(tweet_id) AS nb_tweets,
    coalesce(sum(like_counts), 0)::BIGINT AS sum_likes,
    coalesce(sum(retweet_counts), 0)::BIGINT AS sum_retweets
FROM seats
LEFT JOIN party_posts ON annee = annee_election AND party IS NOT DISTINCT FROM nom_derniere_election
GROUP BY ALL
