-- Each race with its only winner, next to the district's race before it.
WITH entries AS (
    SELECT c.*, a.code_circonscription
    FROM {candidacy_view} AS c JOIN affiliation_elections AS a ON a.id = c.candidacy_id
    WHERE a.code_circonscription != ''
), races AS (
    SELECT code_circonscription, annee_election, count(DISTINCT id_candidat) AS n_candidates,
        count(DISTINCT id_candidat) FILTER (resultat_election) AS n_winners,
        if(n_winners = 1, min(id_candidat) FILTER (resultat_election), NULL) AS winner_id,
        if(n_winners = 1,
            first(nom_derniere_election ORDER BY candidacy_id) FILTER (resultat_election),
            NULL) AS winner_party
    FROM entries GROUP BY code_circonscription, annee_election
)
SELECT race.*, earlier.annee_election AS previous_year, earlier.winner_id AS previous_winner_id,
    earlier.winner_party AS previous_party,
    CASE WHEN race.winner_id IS NULL OR earlier.winner_id IS NULL THEN 'unknown'
        WHEN race.winner_id = earlier.winner_id THEN 'reelected'
        WHEN race.winner_party IS NULL OR earlier.winner_party IS NULL THEN 'unknown'
        WHEN race.winner_party = earlier.winner_party THEN 'held'
        ELSE 'gained' END AS seat_change,
    if(earlier.winner_id IS NULL, NULL, (
        SELECT count(DISTINCT id_candidat) FROM entries AS e
        WHERE e.code_circonscription = race.code_circonscription
            AND e.annee_election = race.annee_election
            AND sortant AND id_candidat != earlier.winner_id
    )) AS n_false_incumbents
FROM races AS race ASOF LEFT JOIN races AS earlier
    ON race.code_circonscription = earlier.code_circonscription
    AND race.annee_election > earlier.annee_election
