-- Roster rows that share an account, a username, or name and birth date with an earlier row.
WITH people AS (
    SELECT id, id_twitter, upper(username) AS username, date_naissance,
        nullif(regexp_replace(upper(replace(prenom, 'ß', 'SS')), '[^\pL\pN]', '', 'g'), '')
            AS prenom,
        nullif(regexp_replace(upper(replace(nom, 'ß', 'SS')), '[^\pL\pN]', '', 'g'), '') AS nom
    FROM {read_candidates}
),
pairs(id_candidat, matched_on, other) AS (
    SELECT a.id, 'account', b.id FROM people AS a JOIN people AS b USING (id_twitter)
    UNION ALL
    SELECT a.id, 'username', b.id FROM people AS a JOIN people AS b USING (username)
    UNION ALL
    SELECT a.id, 'name_and_birth', b.id
    FROM people AS a JOIN people AS b USING (prenom, nom, date_naissance)
)
SELECT id_candidat, matched_on, min(other) AS first_id
FROM pairs
WHERE other < id_candidat
GROUP BY ALL
