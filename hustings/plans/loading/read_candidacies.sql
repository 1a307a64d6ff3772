-- The candidacy list, typed.
SELECT
    id,
    id_candidat,
    annee_election,
    nullif(nom_annee_election, '') AS nom_annee_election,
    try_cast(regexp_extract(code_departement, '^\d{1,9}$') AS INTEGER) AS code_departement,
    nullif(code_circonscription, '') AS code_circonscription,
    CASE sortant WHEN '1' THEN true WHEN '0' THEN false END AS sortant,
    CASE dissident WHEN '1' THEN true WHEN '0' THEN false END AS dissident,
    CASE resultat_election WHEN '1' THEN true WHEN '0' THEN false END AS resultat_election
FROM affiliation_elections
