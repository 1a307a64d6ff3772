-- The feature table prepared for learning, with ages as of 2023-02-28.
SELECT
    candidacy_id,
    if(annee_election = 2022, 'test', 'train') AS split,
    resultat_election::INTEGER AS label,
    (2023 - year(date_naissance) - (strftime(date_naissance, '%m-%d') > '02-28')::INTEGER)::INTEGER
        AS age,
    id_twitter IS NULL AS compte_twitter,
    greatest(coalesce(date_premier_tour - date_creation_compte, 0), 0)::INTEGER AS xp_twitter,
    sexe, nom_derniere_election, sortant, dissident, parti_vainqueur_presidentielles,
    COLUMNS('^(nb|sum|max|avg)_')
FROM {extract_feature_table}
