-- Every filled foreign key with each row that it matches, or with nulls if it matches none.
WITH cells AS {input_cells},
links(table_name, column_name, parent_table, parent_column) AS (
    VALUES ('posts', 'author_id', 'candidats', 'id_twitter'),
        ('affiliation_elections', 'id_candidat', 'candidats', 'id'),
        ('affiliation_elections', 'annee_election', 'contexte_elections', 'annee'),
        ('affiliation_elections', 'nom_annee_election', 'denomination_partis', 'nom_annee_election')
)
SELECT child.*, parent.table_name AS parent_table, parent.row_ref AS parent_ref
FROM cells AS child
JOIN links USING (table_name, column_name)
LEFT JOIN cells AS parent
    ON parent.table_name = links.parent_table
    AND parent.column_name = links.parent_column
    AND parent.value = child.value
WHERE child.value <> ''
