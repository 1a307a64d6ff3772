-- Every row as an array of numbers.
SELECT candidacy_id, split, label, list(value ORDER BY position) AS features
FROM {encoded_cells}
GROUP BY ALL
