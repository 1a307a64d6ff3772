-- The feature table's first five rows.
SELECT * FROM {extract_feature_table} ORDER BY candidacy_id LIMIT 5
