-- Each candidacy with its person, party and election.
SELECT
    a.id AS candidacy_id, a.id_candidat, c.prenom, c.nom, c.sexe, c.date_naissance, c.id_twitter,
    c.compte_verifie, c.date_creation_compte, a.annee_election, e.date_premier_tour,
    a.nom_annee_election, nullif(d.nom_derniere_election, '') AS nom_derniere_election,
    a.sortant, a.dissident,
    if(nullif(d.nom_derniere_election, '') = e.parti_vainqueur_presidentielles, 1, 0)
        AS parti_vainqueur_presidentielles,
    a.resultat_election
FROM {read_candidacies} AS a
JOIN {read_candidates} AS c ON c.id = a.id_candidat
JOIN {typed_elections} AS e ON e.annee = a.annee_election
JOIN denomination_partis AS d ON d.nom_annee_election = a.nom_annee_election
