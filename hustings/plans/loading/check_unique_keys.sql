-- Values of unique columns that occur more than once.
SELECT table_name, column_name, value AS key_value, count(*) AS n_rows
FROM {input_cells}
WHERE value <> '' AND table_name || '.' || column_name IN (
    'candidats.id_twitter', 'candidats.username', 'contexte_elections.date_premier_tour', 'posts.id'
)
GROUP BY ALL
HAVING count(*) > 1
