-- Texts that are too long for their stored column.
WITH limits(column_name, max_length) AS (
    VALUES ('prenom', 100), ('nom', 100), ('sexe', 1), ('username', 255),
        ('nom_annee_election', 50), ('nom_derniere_election', 50),
        ('parti_vainqueur_presidentielles', 50),
        ('preoccupation1', 50), ('preoccupation2', 50), ('preoccupation3', 50),
        ('code_circonscription', 10), ('reply_settings', 30), ('tag', 255)
)
SELECT table_name, row_ref, column_name, max(length(value))::INTEGER AS actual_length, max_length
FROM {input_cells} JOIN limits USING (column_name)
WHERE length(value) > max_length
GROUP BY ALL
