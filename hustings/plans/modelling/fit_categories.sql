-- The model's features in order: training categories but each column's first, then the numbers.
WITH categories AS (
    SELECT DISTINCT unnest(['nom_derniere_election', 'sexe']) AS source_column,
        unnest([nom_derniere_election, sexe]) AS category
    FROM {candidacy_view}
    WHERE annee_election <> 2022 AND resultat_election IS NOT NULL
),
features AS (
    SELECT 1 AS part, source_column || '_' || coalesce(category, 'nan') AS feature_name, *
    FROM categories
    QUALIFY row_number() OVER (PARTITION BY source_column ORDER BY category NULLS LAST) > 1
    UNION
    SELECT 2, column_name, column_name, NULL FROM {numeric_inputs}
)
SELECT
    row_number() OVER (ORDER BY part, source_column, category NULLS LAST)::INTEGER - 1 AS position,
    feature_name, source_column, category
FROM features
