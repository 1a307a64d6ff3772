-- Every post once for each campaign and window that it belongs to.
WITH paired AS (
    SELECT *
    FROM (
        SELECT DISTINCT id_candidat, annee_election, id_twitter, date_premier_tour AS poll
        FROM {candidacy_view}
    )
    JOIN {flatten_posts} ON author_id = id_twitter
)
SELECT *, 'elec_period' AS w FROM paired WHERE year(publication_date) = annee_election
UNION ALL SELECT *, 'reserve_period' FROM paired WHERE publication_date BETWEEN poll - 21 AND poll
UNION ALL SELECT *, 'last_week' FROM paired WHERE publication_date BETWEEN poll - 7 AND poll
UNION ALL
SELECT paired.*, ['1st_concern', '2nd_concern', '3rd_concern'][concern]
FROM paired JOIN {concern_posts} AS c ON c.tweet_id = paired.tweet_id AND annee = annee_election
