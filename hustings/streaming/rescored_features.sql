-- The test year's aggregates once all pages have landed: all of a rescoring that is not a forecast.
SELECT candidacy_id, nb_tweets_elec_period, sum_likes_elec_period, changed
FROM {candidacy_view} JOIN {refresh_features_incremental} USING (id_candidat, annee_election)
WHERE annee_election = 2022
