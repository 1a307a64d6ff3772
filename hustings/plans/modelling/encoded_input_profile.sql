-- Missing values and range of each encoded feature, per split.
SELECT split, position, feature_name, count(*) AS n_rows, count(*) - count(value) AS n_missing,
    min(value) AS minimum, max(value) AS maximum
FROM {encoded_cells}
GROUP BY ALL
