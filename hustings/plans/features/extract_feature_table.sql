-- Each candidacy with the aggregates of its campaign.
SELECT * FROM {candidacy_view} JOIN {post_aggregates} USING (id_candidat, annee_election)
