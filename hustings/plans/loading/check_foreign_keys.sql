-- Foreign keys that match no row.
SELECT table_name, row_ref, column_name, value AS missing_value
FROM {foreign_key_matches}
WHERE parent_ref IS NULL
