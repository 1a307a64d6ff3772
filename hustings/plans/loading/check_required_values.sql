-- Required values that are missing.
SELECT table_name, row_ref, column_name
FROM {input_cells}
WHERE coalesce(value, '') = '' AND table_name || '.' || column_name IN (
    'candidats.prenom', 'candidats.nom', 'denomination_partis.nom_annee_election', 'posts.id'
)
