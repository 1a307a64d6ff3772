-- The sentiment scores of each campaign's posts in the older files.
SELECT id_candidat, annee_election, count(*) AS n_posts, count(polarity) AS n_scored,
    count(*) FILTER (polarity > 0) AS n_positive, count(*) FILTER (polarity < 0) AS n_negative,
    avg(polarity) AS mean_polarity
FROM (SELECT DISTINCT id_candidat, annee_election, id_twitter FROM {candidacy_view})
JOIN {load_legacy_posts} ON author_id = id_twitter AND year(publication_date) = annee_election
GROUP BY ALL
