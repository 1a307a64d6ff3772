-- For every non-zero value, how many candidacies equal and exceed it.
SELECT DISTINCT column_name, value AS x,
    count(*) OVER (PARTITION BY column_name, value) AS n_equal,
    rank() OVER (PARTITION BY column_name ORDER BY value DESC) - 1 AS n_above
FROM {activity_cells}
WHERE value <> 0
