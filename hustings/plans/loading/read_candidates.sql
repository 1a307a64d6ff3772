-- The roster, typed.
SELECT
    id,
    nullif(prenom, '') AS prenom,
    nullif(nom, '') AS nom,
    nullif(sexe, '') AS sexe,
    try_strptime(regexp_extract(date_naissance, '^\d\d/\d\d/\d{4}$'), '%d/%m/%Y')::DATE
        AS date_naissance,
    id_twitter,
    nullif(username, '') AS username,
    CASE compte_verifie WHEN '1' THEN true WHEN '0' THEN false END AS compte_verifie,
    try_strptime(regexp_extract(date_creation_compte, '^\d\d/\d\d/\d{4}$'), '%d/%m/%Y')::DATE
        AS date_creation_compte
FROM candidats
