-- The rows that a load refuses, each with the first reason that applies.
WITH invalid AS (
    SELECT table_name, row_ref FROM {check_required_values}
    UNION SELECT table_name, row_ref FROM {check_text_lengths}
    UNION SELECT table_name, row_ref FROM {check_formats}
),
duplicate AS (
    SELECT 'candidats' AS table_name, id::VARCHAR AS row_ref
    FROM {read_candidates}
    QUALIFY (id_twitter IS NOT NULL AND id > min(id) OVER (PARTITION BY id_twitter))
        OR (username IS NOT NULL AND id > min(id) OVER (PARTITION BY username))
    UNION
    SELECT 'contexte_elections', annee::VARCHAR
    FROM contexte_elections
    WHERE date_premier_tour <> ''
    QUALIFY annee > min(annee) OVER (PARTITION BY date_premier_tour)
    UNION
    SELECT 'posts', file_name || '#' || file_pos
    FROM {parsed_records}
    WHERE tweet_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY file_name, file_pos) > 1
),
orphan AS (
    SELECT m.table_name, m.row_ref
    FROM {foreign_key_matches} AS m
    LEFT JOIN (FROM invalid UNION FROM duplicate) AS refused
        ON refused.table_name = m.parent_table AND refused.row_ref = m.parent_ref
    GROUP BY m.table_name, m.row_ref, m.column_name
    HAVING count(m.parent_ref) = count(refused.row_ref)
)
SELECT table_name, row_ref, ['invalid', 'duplicate', 'orphan'][min(rank)] AS reason
FROM (
    SELECT *, 1 AS rank FROM invalid
    UNION ALL SELECT *, 2 FROM duplicate
    UNION ALL SELECT *, 3 FROM orphan
)
GROUP BY table_name, row_ref
