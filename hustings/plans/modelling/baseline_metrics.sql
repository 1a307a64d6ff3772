-- The scores of four rules of thumb on both splits.
WITH guesses AS (
    SELECT split, label = 1 AS won,
        unnest(['everyone', 'incumbent', 'president_party', 'popular']) AS rule,
        unnest([
            true, sortant IS TRUE, parti_vainqueur_presidentielles = 1, sum_likes_elec_period > 400
        ]) AS guess
    FROM {model_frame}
)
SELECT
    rule,
    split,
    count(won) AS n_rows,
    count(*) FILTER (won AND guess) AS tp,
    count(*) FILTER (NOT won AND guess) AS fp,
    count(*) FILTER (won AND NOT guess) AS fn,
    count(*) FILTER (NOT won AND NOT guess) AS tn,
    coalesce((tp + tn) / nullif(n_rows, 0), 0) AS accuracy_score,
    coalesce(tp / nullif(tp + fp, 0), 0) AS precision_score,
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall_score,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_score
FROM guesses
GROUP BY rule, split
