-- The number of candidacies in each district of the test year.
SELECT code_circonscription, count(*) AS n_candidacies
FROM {candidacy_view} AS v JOIN affiliation_elections ON id = candidacy_id
WHERE v.annee_election = 2022 AND code_circonscription <> ''
GROUP BY code_circonscription
