-- Winners, losers and balancing weights of both splits.
SELECT
    split,
    count(*) FILTER (NOT resultat_election) AS n_lost,
    count(*) FILTER (resultat_election) AS n_won,
    count(candidacy_id) - count(resultat_election) AS n_unlabelled,
    count(resultat_election) AS total,
    total / nullif(2 * n_lost, 0) AS weight_lost,
    total / nullif(2 * n_won, 0) AS weight_won
FROM (SELECT unnest(['train', 'test']) AS split)
LEFT JOIN {candidacy_view} ON split = if(annee_election = 2022, 'test', 'train')
GROUP BY split
