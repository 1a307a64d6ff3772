-- Every encoded feature of every row, one row per cell.
WITH features AS {fit_categories}
SELECT candidacy_id, split, label, position, feature_name, value
FROM {numeric_inputs} JOIN features ON source_column = column_name
UNION ALL
SELECT candidacy_id, split, label, position, feature_name,
    (value IS NOT DISTINCT FROM category)::DOUBLE
FROM (
    SELECT candidacy_id, split, label, unnest(['nom_derniere_election', 'sexe']) AS source_column,
        unnest([nom_derniere_election, sexe]) AS value
    FROM {model_frame}
)
JOIN features USING (source_column)
