-- The test year's features after collecting and loading: all of a refresh that is not a forecast.
WITH merged AS {records_after_collection},
refused AS (
    WITH posts AS (SELECT * FROM merged)
    SELECT table_name || ':' || row_ref FROM {quarantine_rows}
),
kept_posts AS (FROM merged WHERE 'posts:' || file_name || '#' || file_pos NOT IN (FROM refused)),
kept_people AS (FROM candidats WHERE 'candidats:' || id NOT IN (FROM refused)),
kept_candidacies AS (
    FROM affiliation_elections WHERE 'affiliation_elections:' || id NOT IN (FROM refused)
)
SELECT candidacy_id, id_candidat, nb_tweets_elec_period, sum_likes_reserve_period,
    resultat_election::INTEGER AS label
FROM (
    WITH posts AS (FROM kept_posts), candidats AS (FROM kept_people),
        affiliation_elections AS (FROM kept_candidacies)
    SELECT * FROM {extract_feature_table}
)
WHERE annee_election = 2022
