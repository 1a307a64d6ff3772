-- Type and numbers of filled and missing values of each feature column.
SELECT
    column_name,
    CASE cell.kind WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(cell.kind) END
        AS data_type,
    cell.n_rows AS n_rows,
    cell.n_filled AS n_filled,
    cell.n_rows - cell.n_filled AS n_missing
FROM (
    SELECT struct_pack(
        kind := typeof(any_value(COLUMNS(*))), n_rows := count(*), n_filled := count(COLUMNS(*))
    )
    FROM (SELECT * EXCLUDE candidacy_id FROM {extract_feature_table})
)
UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
